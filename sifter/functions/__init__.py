"""Column expressions shared by the jobs; all of them run inside the JVM."""

from sifter.functions.draws import uniform_draw
from sifter.functions.parsing import null_if_sentinel, parse_float, trim_space
from sifter.functions.text import tokenize

__all__ = ["null_if_sentinel", "parse_float", "tokenize", "trim_space", "uniform_draw"]
