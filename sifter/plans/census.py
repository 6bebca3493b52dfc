"""Census income-band jobs.

Clean rows have no null in any of the 15 columns and five numbers
(age, educationnum, capitalgain, capitalloss, hoursperweek) that parse as
32-bit floats.  Category values are kept byte for byte; the band is ``class``
trimmed of surrounding white space and one trailing '.'.  Categories and the
band are coded by dictionaries fitted on clean training rows (most frequent 0,
ties by code point, unseen values get the dictionary size) and used as ordered
numbers.  The 12 model inputs are the five numbers then the seven codes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.functions.parsing import NUMBER_PATTERN, trim_space
from sifter.operators.cleaning import parse_complete_rows, require_columns
from sifter.operators.encoding import (
    apply_category_indexer,
    category_dictionary,
    fit_category_indexer,
    value_counts,
)
from sifter.operators.features import assemble_features
from sifter.operators.metrics import threshold_metrics
from sifter.operators.models import (
    compare_classifiers,
    decision_tree,
    fitted,
    logistic,
    positive_probability,
    random_forest,
    split_accuracy,
)
from sifter.operators.partitioning import as_report, dealt, persisted
from sifter.session import run_folder
from sifter.sources.tables import CENSUS_COLUMNS, read_table, table_path

NUMERIC = ["age", "educationnum", "capitalgain", "capitalloss", "hoursperweek"]
CATEGORICAL = ["workclass", "maritalstatus", "occupation", "relationship", "race", "sex", "nativecountry"]
AUDITED = ["age", "fnlwgt", "educationnum", "capitalgain", "capitalloss", "hoursperweek"]
CODED = [*CATEGORICAL, "band"]
INDEXED = [f"{c}_index" for c in CATEGORICAL]
FEATURES = [*NUMERIC, *INDEXED]
PROFILED = [
    "workclass", "education", "maritalstatus", "occupation", "relationship", "race", "sex", "nativecountry",
]
#: A branch in the printed form of a tree.
SPLIT_FEATURE = re.compile(r"(?:If|Else) \(feature (\d+)")


def read_census(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    return read_table(spark, path, CENSUS_COLUMNS, file_format)


def band(c: str = "class") -> F.Column:
    """A class value without surrounding white space and one trailing '.'."""
    return F.regexp_replace(trim_space(c), "\\.\\z", "")


def clean_records(
    raw: DataFrame,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
    label: str = "class",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Complete records: float numbers, raw categories, ``band``, and the raw columns in ``keep``."""
    require_columns(raw, [*numeric, *categorical, label, *keep])
    clean = parse_complete_rows(raw, list(numeric), raw.columns)
    return clean.select(*numeric, *categorical, band(label).alias("band"), *keep)


def _tables(folder: str) -> tuple[str, str]:
    return table_path(folder, "census_train"), table_path(folder, "census_test")


def clean_pair(spark: SparkSession, tables: str, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Clean rows of both tables."""
    train, test = (clean_records(read_census(spark, path), keep=keep) for path in _tables(tables))
    return train, test


# --- ingest and profiles ------------------------------------------------------------

def ingest(spark: SparkSession, train_path: str, test_path: str, output_path: str) -> DataFrame:
    train, test = (clean_records(read_census(spark, path)) for path in (train_path, test_path))
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    both.select("split", *NUMERIC, *CATEGORICAL, "band").write.parquet(output_path)
    return spark.read.parquet(output_path)


def census_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return ingest(spark, *_tables(tables), f"{run_folder(spark, 'census_ingest')}/clean")


def numeric_parse_audit(spark: SparkSession, tables: str) -> DataFrame:
    """(table_name, column_name, rows, nulls, unparsable) for the six numeric columns."""
    parts = []
    for name, path in zip(("census_train", "census_test"), _tables(tables)):
        raw = read_census(spark, path)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(AUDITED):
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                F.count_if(~trim_space(c).rlike(NUMBER_PATTERN)).alias(f"u{i}"),
            ]
        rows = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"u{i}").alias("unparsable"))
                for i, c in enumerate(AUDITED)
            ]
        )
        parts.append(raw.agg(*aggs).select(F.lit(name).alias("table_name"), "rows", F.inline(rows)))
    return parts[0].unionByName(parts[1]).select("table_name", "column_name", "rows", "nulls", "unparsable")


def band_prevalence(spark: SparkSession, tables: str) -> DataFrame:
    """(table_name, band, rows, share) over clean rows of each table."""
    parts = []
    for name, path in zip(("census_train", "census_test"), _tables(tables)):
        counts = clean_records(read_census(spark, path)).groupBy("band").agg(F.count(F.lit(1)).alias("rows"))
        # One row per distinct band, so a window over all of them is small.
        total = F.sum("rows").over(Window.partitionBy())
        parts.append(counts.select(F.lit(name).alias("table_name"), "band", "rows", (F.col("rows") / total).alias("share")))
    return parts[0].unionByName(parts[1])


def category_dictionary_table(spark: SparkSession, tables: str) -> DataFrame:
    train, _ = clean_pair(spark, tables)
    return category_dictionary(train, CODED)


def unseen_categories(spark: SparkSession, tables: str) -> DataFrame:
    """(column_name, value, test_rows) for test values no clean training row holds."""
    train, test = clean_pair(spark, tables)
    seen = value_counts(train, CODED).select("column_name", "value")
    counts = value_counts(test, CODED)
    return counts.join(seen, ["column_name", "value"], "left_anti").select(
        "column_name", "value", F.col("rows").alias("test_rows")
    )


def dictionary_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Values whose train-fitted and test-fitted codes differ (raw ``class``, untrimmed)."""
    cols = [*CATEGORICAL, "class"]
    train, test = clean_pair(spark, tables, keep=["class"])
    a = category_dictionary(train, cols).select("column_name", "value", F.col("code").alias("train_code"))
    b = category_dictionary(test, cols).select("column_name", "value", F.col("code").alias("test_code"))
    both = a.join(b, ["column_name", "value"], "full_outer")
    return both.where(~F.col("train_code").eqNullSafe(F.col("test_code")))


def majority_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of always predicting the most frequent clean training band."""
    train, test = clean_pair(spark, tables)
    top = train.groupBy("band").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("band")).limit(1)
    majority = top.first()
    label = majority["band"] if majority else None
    parts = []
    for name, df in (("train", train), ("test", test)):
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.avg(F.when(F.col("band") == F.lit(label), 1.0).otherwise(0.0)).alias("accuracy"),
            ).select(F.lit(name).alias("split"), F.lit(label).cast("string").alias("majority_band"), "rows", "accuracy")
        )
    return parts[0].unionByName(parts[1])


def population_profile(spark: SparkSession, tables: str) -> DataFrame:
    """People that each category value and band stand for, by the sampling weights of both tables."""
    train, test = (
        clean_records(read_census(spark, path), [*NUMERIC, "fnlwgt"], PROFILED) for path in _tables(tables)
    )
    people = train.unionByName(test).where(F.abs("fnlwgt") < float("inf"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lower(trim_space(c)).alias("value")) for c in PROFILED])
    counts = people.select("band", F.col("fnlwgt").cast("double").alias("people"), F.inline(pairs))
    counts = counts.groupBy("column_name", "value", "band").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("people").alias("population")
    )
    total = F.sum("population").over(Window.partitionBy("column_name", "value"))
    return counts.withColumn("share", F.try_divide("population", total))


# --- coded features and models -----------------------------------------------------

@dataclass
class Coding:
    """Dictionaries fitted on training records, and the model inputs they make."""

    indexer: StringIndexerModel
    numeric: list[str]
    categorical: list[str]

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *[f"{c}_index" for c in self.categorical]]

    @property
    def bands(self) -> list[str]:
        """Bands by code."""
        return list(self.indexer.labelsArray[-1])

    def apply(self, clean: DataFrame) -> DataFrame:
        """Add the codes, ``label`` and the assembled ``features``."""
        coded = apply_category_indexer(self.indexer, clean).withColumnRenamed("band_index", "label")
        return assemble_features(coded, self.features)


@contextmanager
def prepared(
    train: DataFrame,
    test: DataFrame,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
    partitions: int | None = None,
) -> Iterator[tuple[Coding, DataFrame, DataFrame]]:
    """Code clean records and keep both tables in memory while the block runs."""
    with persisted(dealt(train, partitions)) as rows:
        coding = Coding(fit_category_indexer(rows, [*categorical, "band"]), list(numeric), list(categorical))
        with persisted(coding.apply(rows)) as coded, persisted(coding.apply(test)) as coded_test:
            yield coding, coded, coded_test


def indexed_features(spark: SparkSession, tables: str) -> DataFrame:
    """Coded features of clean rows of both tables, written as a table."""
    out = f"{run_folder(spark, 'census_features')}/features"
    with prepared(*clean_pair(spark, tables)) as (_, train, test):
        both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
        both.select("split", *FEATURES, "label").write.parquet(out)
    return spark.read.parquet(out)


def classify(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    estimators: dict[str, object],
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
    label: str = "class",
    columns: Sequence[str] = CENSUS_COLUMNS,
    file_format: str = "parquet",
    partitions: int | None = None,
) -> DataFrame:
    """(model, split, rows, accuracy) of estimators on coded records of two tables.

    ``columns`` are those of the inputs; a record with a null in any is dropped.
    For ``partitions`` see ``fit_partitions``.
    """
    train, test = (
        clean_records(read_table(spark, path, list(columns), file_format), numeric, categorical, label)
        for path in (train_path, test_path)
    )
    with prepared(train, test, numeric, categorical, partitions) as (_, coded, coded_test):
        return as_report(compare_classifiers(coded, coded_test, "label", estimators))


def trees(seed: int = 42) -> dict[str, object]:
    """A depth-5 tree and a forest of ten, with fixed seeds."""
    return {"decision_tree": decision_tree("label", seed=seed), "random_forest": random_forest("label", seed=seed)}


def classify_linear(spark: SparkSession, train_path: str, test_path: str, **roles) -> DataFrame:
    """Train and test accuracy of an unpenalised logistic model; ``roles`` as in ``classify``."""
    found = classify(spark, train_path, test_path, {"logistic": logistic("label", reg=0.0)}, **roles)
    return found.drop("model")


def classify_trees(spark: SparkSession, train_path: str, test_path: str, seed: int = 42, **roles) -> DataFrame:
    """Train and test accuracy of a tree and a forest; ``roles`` as in ``classify``."""
    return classify(spark, train_path, test_path, trees(seed), **roles)


def income_linear(spark: SparkSession, tables: str) -> DataFrame:
    return classify_linear(spark, *_tables(tables))


def income_trees(spark: SparkSession, tables: str) -> DataFrame:
    return classify_trees(spark, *_tables(tables))


def decision_tree_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    return classify(spark, *_tables(tables), {"decision_tree": decision_tree("label")}).drop("model")


def random_forest_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    return classify(spark, *_tables(tables), {"random_forest": random_forest("label")}).drop("model")


def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    return classify(spark, *_tables(tables), {"logistic": logistic("label", reg=0.0), **trees()})


def tree_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """(model, feature, splits, importance) for every input of the tree and the forest."""
    found = []
    with prepared(*clean_pair(spark, tables)) as (_, train, _):
        for name, estimator in trees().items():
            model = fitted(estimator, train)
            splits = Counter(
                int(i) for tree in getattr(model, "trees", [model]) for i in SPLIT_FEATURE.findall(tree.toDebugString)
            )
            # A split is written twice, once for each of its branches.
            weights = model.featureImportances.toArray()
            found += [(name, f, splits[i] // 2, float(weights[i])) for i, f in enumerate([*NUMERIC, *CATEGORICAL])]
    return spark.createDataFrame(found, "model string, feature string, splits bigint, importance double")


def logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    with prepared(*clean_pair(spark, tables)) as (_, train, _):
        model = fitted(logistic("label", reg=0.0), train)
    rows = [(f, i, float(w)) for i, (f, w) in enumerate(zip(FEATURES, model.coefficients, strict=True))]
    rows.append(("intercept", len(FEATURES), float(model.intercept)))
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def linear_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    with prepared(*clean_pair(spark, tables)) as (_, train, test):
        scored = fitted(logistic("label", reg=0.0), train).transform(test)
        return threshold_metrics(
            scored.select("label", positive_probability("probability", "double").alias("p")), "label", "p"
        )


def predicted_bands(coding: Coding, train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows with the probability of band code 1 and the band predicted from it."""
    scored = fitted(logistic("label", reg=0.0), train).transform(test)
    bands = [F.lit(b) for b in [*coding.bands, None, None][:2]]
    return scored.withColumn("probability", positive_probability("probability", "double")).withColumn(
        "predicted_band", F.when(F.col("probability") > 0.5, bands[1]).otherwise(bands[0])
    )


def test_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Each clean test row with its probability of band code 1 and the predicted band; written."""
    out = f"{run_folder(spark, 'census_predictions')}/predictions"
    with prepared(*clean_pair(spark, tables)) as (coding, train, test):
        scored = predicted_bands(coding, train, test)
        scored.select(*FEATURES, "band", "probability", "predicted_band").write.parquet(out)
    return spark.read.parquet(out)


def group_error_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and error rates of the linear model on test records, by sex and by race."""
    with prepared(*clean_pair(spark, tables)) as (coding, train, test):
        scored = predicted_bands(coding, train, test)
        groups = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.lower(trim_space(c)).alias("value")) for c in ("sex", "race")]
        )
        high = F.lit([*coding.bands, None, None][1])
        rows = scored.select(
            F.inline(groups),
            (F.col("label") == 1).alias("actual"),
            (F.col("label") == 0).alias("low"),
            F.coalesce(F.col("predicted_band") == high, F.lit(False)).alias("predicted"),
            (F.col("predicted_band") == F.col("band")).alias("right"),
        )

        def share(part: F.Column, whole: F.Column) -> F.Column:
            return F.try_divide(F.count_if(part).cast("double"), F.count_if(whole))

        every = F.lit(True)
        return as_report(
            rows.groupBy("column_name", "value").agg(
                F.count(F.lit(1)).alias("rows"),
                share(F.col("actual"), every).alias("actual_share"),
                share(F.col("predicted"), every).alias("predicted_share"),
                share(F.col("right"), every).alias("accuracy"),
                share(F.col("predicted") & F.col("low"), F.col("low")).alias("false_positive_rate"),
                share(~F.col("predicted") & F.col("actual"), F.col("actual")).alias("false_negative_rate"),
            )
        )


def income_linear_per_table(spark: SparkSession, tables: str) -> DataFrame:
    """Linear model with each table coded by dictionaries fitted on that table itself."""
    train, test = clean_pair(spark, tables, keep=["class"])

    def own_codes(df: DataFrame) -> DataFrame:
        coded = apply_category_indexer(fit_category_indexer(df, [*CATEGORICAL, "class"]), df)
        # The solver's own copy of the rows needs the memory that text columns would take.
        return assemble_features(coded.withColumnRenamed("class_index", "label"), FEATURES).select("features", "label")

    # Raw classes can have more than two codes (spellings with and without the
    # leading space); each is a class of its own.
    with persisted(dealt(train)) as rows, persisted(own_codes(rows)) as coded:
        return as_report(split_accuracy(fitted(logistic("label", reg=0.0), coded), coded, own_codes(test)))
