"""Model operators: feature preparation, logistic regression, split, metrics.

Statistics are fitted with distributed aggregates; only fitted values (fill
values, means, scales, category lists, class counts) reach the driver. The
fit itself is Spark ML's logistic regression, whose every iteration is one
distributed aggregation over the cached design.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root, scratch_folder
from .quantiles import exact_median
from .ranking import materialize, rank_rows

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType, T.BooleanType)

MERGED_SHARE = 0.5  # equal rows are merged before a fit where this share of them, or less, would be left

POSITIVE_LABELS = ("1", "true", "yes", "y", "positive", "success")


def split_feature_kinds(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Numbers and booleans are numeric features; every other type is a category."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    numeric = [c for c in columns if isinstance(types[c], NUMERIC_TYPES)]
    text = [c for c in columns if c not in numeric]
    return numeric, text


@dataclass
class FeaturePlan:
    """Fitted preparation of model features.

    The categories of text features form a table, ``dictionary``: a value's
    ``place`` among those of its ``feature``. It is joined to the rows, so a
    feature may have any number of categories; only their number is kept here.
    """

    numeric: list[str]
    text: list[str]
    fills: dict[str, object] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    dictionary: DataFrame | None = None

    def only(self, features: Sequence[str]) -> "FeaturePlan":
        """The plan of some of the features; each is prepared by itself, so nothing else changes."""
        def pick(fitted: dict) -> dict:
            return {c: v for c, v in fitted.items() if c in features}

        return FeaturePlan([c for c in self.numeric if c in features], [c for c in self.text if c in features],
                           pick(self.fills), pick(self.means), pick(self.scales), pick(self.sizes), self.dictionary)

    @property
    def starts(self) -> dict[str, int]:
        """Where each feature's terms begin in the design vector: numbers first, then the categories."""
        lengths = [*[1 for _ in self.numeric], *[self.sizes[c] for c in self.text]]
        return dict(zip([*self.numeric, *self.text], accumulate(lengths, initial=0)))

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(self.sizes[c] for c in self.text)

    def places(self, features: Sequence[str]) -> list[int]:
        """Places of the features' terms in the design vector."""
        return [k for c in [*self.numeric, *self.text] if c in features
                for k in range(self.starts[c], self.starts[c] + self.sizes.get(c, 1))]

    def term_table(self, spark: SparkSession) -> DataFrame:
        """``place`` in the design vector and ``term``: numbers by name, then 'feature=value' per category."""
        numbers = spark.createDataFrame([(self.starts[c], c) for c in self.numeric], "place long, term string")
        if not self.text:
            return numbers
        start = F.create_map(*[F.lit(x) for c in self.text for x in (c, self.starts[c])])
        return numbers.union(self.dictionary.where(F.col("feature").isin(self.text)).select(
            F.col("place") + start[F.col("feature")], F.concat("feature", F.lit("="), "value")))

    @property
    def terms(self) -> list[str]:
        """All terms in order, for models small enough to list."""
        return [r["term"] for r in self.term_table(SparkSession.getActiveSession()).orderBy("place").collect()]

    @property
    def categories(self) -> dict[str, list[str]]:
        """All categories by feature, for models small enough to list."""
        return {r["feature"]: r["categories"] for r in self.table(SparkSession.getActiveSession()).where(
            "kind = 'text'").collect()}

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per feature: kind, fill value, mean, scale and categories."""
        rows = [(c, "number", None if self.fills.get(c) is None else str(float(self.fills[c])), self.means.get(c), self.scales.get(c))
                for c in self.numeric]
        rows += [(c, "text", self.fills.get(c), None, None) for c in self.text]
        features = spark.createDataFrame(rows, "feature string, kind string, fill_value string, mean double, scale double")
        if not self.text:
            return features.withColumn("categories", F.lit(None).cast("array<string>"))
        listed = self.dictionary.groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("categories"))
        none = F.when(F.col("kind") == "text", F.array().cast("array<string>"))
        return features.join(listed, "feature", "left").withColumn("categories", F.coalesce("categories", none))


def _long_values(df: DataFrame, columns: Sequence[str], cast: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(cast).alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def fit_feature_plan(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> FeaturePlan:
    """Fit fill values, scaling and categories.

    Numbers: the interpolated median fills nulls; then the mean and the
    population standard deviation (1 when it is 0) standardise. Text: the
    most frequent value fills nulls, ties to the lowest; categories are all
    distinct values after filling, sorted.
    """
    plan = FeaturePlan(list(numeric), list(text))
    if plan.numeric:
        medians = exact_median(_long_values(df, plan.numeric, "double"), ["feature"], "value")
        plan.fills.update({r["feature"]: r["median"] for r in medians.collect()})
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(plan.fills.get(c))).alias(c)
                  for c in plan.numeric]
        moments = df.select(*filled).agg(
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(plan.numeric)],
            *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(plan.numeric)],
        ).first()
        for i, c in enumerate(plan.numeric):
            plan.means[c] = moments[f"m_{i}"]
            sd = moments[f"s_{i}"]
            plan.scales[c] = 1.0 if sd is None or sd == 0 or math.isnan(sd) else sd
    if plan.text:
        counts = (_long_values(df, plan.text, "string").where(F.col("value").isNotNull())
                  .groupBy("feature", "value").agg(F.count("*").alias("n")))
        ranked = rank_rows(counts, "feature", tiebreak=["value"], descending=False)
        fitted = {r["feature"]: r for r in ranked.groupBy("feature").agg(
            F.count("*").alias("size"), F.min("rank").alias("first"),
            F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("mode")).collect()}  # one row per feature
        plan.sizes = {c: fitted[c]["size"] if c in fitted else 0 for c in plan.text}
        plan.fills.update({c: fitted[c]["mode"]["value"] if c in fitted else None for c in plan.text})
        firsts = F.create_map(*[F.lit(x) for c in plan.text for x in (c, fitted[c]["first"] if c in fitted else 0)])
        # A written table has a known size, by which Spark decides how to join it.
        folder = scratch_folder(df.sparkSession, "categories")
        ranked.select("feature", "value", (F.col("rank") - firsts[F.col("feature")]).cast("long").alias("place")).write.parquet(folder)
        plan.dictionary = df.sparkSession.read.parquet(folder)
    return plan


def prepared_columns(plan: FeaturePlan) -> dict[str, Column]:
    """Filled and standardised numbers, filled text, as new columns."""
    cols = {}
    for c in plan.numeric:
        filled = F.coalesce(F.col(c).cast("double"), F.lit(plan.fills.get(c)).cast("double"))
        cols[f"_num_{c}"] = (filled - F.lit(plan.means[c])) / F.lit(plan.scales[c])
    for c in plan.text:
        cols[f"_txt_{c}"] = F.coalesce(F.col(c).cast("string"), F.lit(plan.fills.get(c)).cast("string"))
    return cols


def build_design(df: DataFrame, plan: FeaturePlan, features_col: str = "features") -> DataFrame:
    """Add the model's feature vector to ``df``."""
    return assemble_design(df.withColumns(prepared_columns(plan)), plan, features_col)


def assemble_design(prepared: DataFrame, plan: FeaturePlan, features_col: str = "features") -> DataFrame:
    """Look up, encode and assemble already prepared feature columns into one vector.

    An unseen category is encoded as all zeros.
    """
    for c in plan.text:
        known = plan.dictionary.where(F.col("feature") == c).select(
            F.col("value").alias(f"_txt_{c}"), F.col("place").cast("double").alias(f"_idx_{c}"))
        unseen = float(plan.sizes[c])  # the last slot, which the encoder drops
        prepared = prepared.join(known, f"_txt_{c}", "left").withColumn(
            f"_idx_{c}", F.coalesce(f"_idx_{c}", F.lit(unseen))).withMetadata(
            f"_idx_{c}", {"ml_attr": {"type": "nominal", "num_vals": plan.sizes[c] + 1}})
    if plan.text:
        prepared = OneHotEncoder(
            inputCols=[f"_idx_{c}" for c in plan.text], outputCols=[f"_ohe_{c}" for c in plan.text],
            dropLast=True, handleInvalid="error",
        ).fit(prepared).transform(prepared)
    inputs = [*[f"_num_{c}" for c in plan.numeric], *[f"_ohe_{c}" for c in plan.text]]
    assembled = VectorAssembler(inputCols=inputs, outputCol=features_col).transform(prepared)
    helper = [c for c in assembled.columns if c.startswith(("_num_", "_txt_", "_idx_", "_ohe_"))]
    return assembled.drop(*helper)


def resolve_positive_class(classes: Sequence[str], positive_class: object = None) -> str:
    """The class whose probability is reported.

    A given class is matched as text. Without one there must be two classes:
    the first reading 1, true, yes, y, positive or success, else the last in
    sort order.
    """
    labels = [str(c) for c in classes]
    if positive_class is not None:
        if str(positive_class) not in labels:
            raise ValueError(f"positive_class {positive_class!r} is not one of the classes {labels}")
        return str(positive_class)
    if len(labels) != 2:
        raise ValueError(f"positive_class must be provided for the classes {labels}")
    for label in labels:
        if label.strip().lower() in POSITIVE_LABELS:
            return label
    return sorted(labels)[-1]


@dataclass
class FittedModel:
    """A fitted, class-balanced logistic regression with its feature plan."""

    plan: FeaturePlan
    classes: list[str]
    model: LogisticRegressionModel
    target: str
    features: list[str] = field(default_factory=list)

    def save(self, path: str) -> None:
        """Write the fitted model and its feature plan under ``path`` (overwriting)."""
        import json

        self.model.write().overwrite().save(f"{path}/model")
        plan = {"numeric": self.plan.numeric, "text": self.plan.text, "fills": self.plan.fills,
                "means": self.plan.means, "scales": self.plan.scales, "sizes": self.plan.sizes,
                "classes": self.classes, "target": self.target, "features": self.features}
        if self.plan.text:
            self.plan.dictionary.where(F.col("feature").isin(self.plan.text)).write.mode("overwrite").parquet(f"{path}/categories")
        session = SparkSession.getActiveSession()
        session.createDataFrame([(json.dumps(plan),)], "plan string").coalesce(1).write.mode("overwrite").text(
            f"{path}/plan")

    @staticmethod
    def load(spark, path: str) -> "FittedModel":
        """Read a model written by ``save``."""
        import json

        model = LogisticRegressionModel.load(f"{path}/model")
        plan = json.loads(spark.read.text(f"{path}/plan").first()[0])
        fp = FeaturePlan(plan["numeric"], plan["text"], plan["fills"], plan["means"], plan["scales"], plan["sizes"],
                         spark.read.parquet(f"{path}/categories") if plan["text"] else None)
        return FittedModel(fp, plan["classes"], model, plan["target"], plan.get("features", [*fp.numeric, *fp.text]))

    def coefficients(self, spark) -> DataFrame:
        """One row per term: the intercept, each number, each 'feature=value'."""
        width = self.plan.width
        if self.model.numFeatures != width:
            raise ValueError(f"the model has {self.model.numFeatures} coefficients for {width} terms")
        if len(self.classes) == 2:
            fitted = [("", self.model.intercept, self.model.coefficients.toArray())]
        else:
            matrix = self.model.coefficientMatrix.toArray()
            fitted = [(f"[{c}]", self.model.interceptVector[k], matrix[k]) for k, c in enumerate(self.classes)]
        rows = [(place, mark, float(value)) for mark, intercept, values in fitted
                for place, value in enumerate([*values, intercept])]
        terms = self.plan.term_table(spark).union(spark.createDataFrame([(width, "intercept")], "place long, term string"))
        return spark.createDataFrame(rows, "place long, mark string, coefficient double").join(terms, "place").select(
            F.concat("term", "mark").alias("term"), "coefficient")

    def score(self, df: DataFrame, positive_class: object = None, *,
              probability_col: str = "probability", predicted_col: str = "predicted") -> DataFrame:
        """Add the positive-class probability and the predicted class."""
        design = build_design(df, self.plan, "_features")
        scored = self.model.transform(design)
        labels = F.array(*[F.lit(c) for c in self.classes])
        new_cols = {predicted_col: F.element_at(labels, F.col("_lr_prediction").cast("int") + 1)}
        if positive_class is not None or len(self.classes) == 2:
            idx = self.classes.index(resolve_positive_class(self.classes, positive_class))
            new_cols[probability_col] = vector_to_array(F.col("_lr_probability"))[idx]
        out = scored.withColumns(new_cols)
        return out.drop("_features", "_lr_raw", "_lr_probability", "_lr_prediction")


def class_label(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


@dataclass
class Design:
    """Training rows prepared once, from which models of any of their features are fitted.

    ``rows`` holds the vector of all features, the class number and the
    class-balancing weight; it is cached until ``release``.
    """

    plan: FeaturePlan
    classes: list[str]
    target: str
    features: list[str]
    total_weight: float
    rows: DataFrame

    def release(self) -> None:
        self.rows.unpersist()


def prepare_design(df: DataFrame, target: str, features: Sequence[str], *, rows_per_partition: int = 500_000,
                   compress: bool = True) -> Design:
    """Fit the preparation of ``features`` and build the weighted design of all rows with a target.

    Each class has the same total weight: w_i = N / (K * rows of i's class).
    With ``compress``, rows that are equal after preparation are merged into
    one with their summed weight, which leaves every fit unchanged. Where few
    rows are equal, merging would only move them all, so they stay as they are.
    """
    rows = df.where(F.col(target).isNotNull())
    numeric, text = split_feature_kinds(rows, list(features))
    if not numeric and not text:
        raise ValueError("a model needs at least one feature column")
    plan = fit_feature_plan(rows, numeric, text)

    counted = rows.groupBy(class_label(target)).agg(F.count("*"), F.approx_count_distinct(F.xxhash64(*features))).collect()
    counts = {str(r[0]): r[1] for r in counted}
    classes = sorted(counts)
    if len(classes) < 2:
        raise ValueError(f"a classifier needs two classes, not {classes}")
    n, k = sum(counts.values()), len(classes)
    weights = {c: n / (k * counts[c]) for c in classes}

    label_of = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    weight_of = F.create_map(*[x for c in classes for x in (F.lit(c), F.lit(weights[c]))])
    prepared = rows.select(
        *[expr.alias(name) for name, expr in prepared_columns(plan).items()],
        label_of[class_label(target)].alias("_label"),
        weight_of[class_label(target)].alias("_weight"),
    )
    if compress and sum(r[2] for r in counted) <= MERGED_SHARE * n:
        prepared = prepared.groupBy(*[c for c in prepared.columns if c != "_weight"]).agg(F.sum("_weight").alias("_weight"))
        # Written once to the shared checkpoint folder: the solver's passes
        # then read plain rows, and a lost executor does not recompute inputs.
        checkpoint_root(rows.sparkSession)
        prepared = prepared.checkpoint(eager=True)
    design = assemble_design(prepared, plan, "_features").select("_features", "_label", "_weight")
    # Each solver iteration is one job over the design; size its partitions
    # to the rows so that small fits are not dominated by task scheduling.
    wanted = max(1, math.ceil(n / rows_per_partition))
    if design.rdd.getNumPartitions() > wanted:
        design = design.coalesce(wanted)
    return Design(plan, classes, target, list(features), sum(weights[c] * counts[c] for c in classes), design.persist())


def fit_design(design: Design, features: Sequence[str] | None = None, *, penalty_c: float = 1.0, max_iter: int = 1000,
               tol: float = 1e-9) -> FittedModel:
    """Fit a class-balanced, L2-penalised logistic regression on all or some features of a design.

    Minimises sum_i w_i * logloss_i + ||beta||^2 / (2 C), intercept not
    penalised. Spark ML minimises the weighted mean loss plus regParam / 2 *
    ||beta||^2, so regParam is 1 / (C * sum of weights).
    """
    chosen = [c for c in design.features if features is None or c in features]
    rows, column = design.rows, "_features"
    if len(chosen) < len(design.features):
        column = "_chosen"
        rows = VectorSlicer(inputCol="_features", outputCol=column, indices=design.plan.places(chosen)).transform(rows)
    lr = LogisticRegression(
        featuresCol=column, labelCol="_label", weightCol="_weight",
        regParam=1.0 / (penalty_c * design.total_weight), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
        family="binomial" if len(design.classes) == 2 else "multinomial",
        probabilityCol="_lr_probability", rawPredictionCol="_lr_raw", predictionCol="_lr_prediction",
    )
    model = lr.fit(rows).setFeaturesCol("_features")
    return FittedModel(design.plan.only(chosen), design.classes, model, design.target, chosen)


def fit_logistic(df: DataFrame, target: str, features: Sequence[str], *, penalty_c: float = 1.0, max_iter: int = 1000,
                 tol: float = 1e-9, rows_per_partition: int = 500_000, compress: bool = True) -> FittedModel:
    """Prepare the rows and fit one model on all ``features``; see ``prepare_design`` and ``fit_design``."""
    design = prepare_design(df, target, features, rows_per_partition=rows_per_partition, compress=compress)
    try:
        return fit_design(design, penalty_c=penalty_c, max_iter=max_iter, tol=tol)
    finally:
        design.release()


def save_models(models: dict[str, FittedModel], path: str) -> None:
    """Write several fitted models under ``path``, with a table of their names and feature columns."""
    spark = SparkSession.getActiveSession()
    for name, model in models.items():
        model.save(f"{path}/{name}")
    rows = [(name, model.target, model.features) for name, model in models.items()]
    spark.createDataFrame(rows, "name string, target string, feature_columns array<string>").coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/index")


def load_models(spark: SparkSession, path: str) -> dict[str, FittedModel]:
    """All models written by ``save_models``, by name."""
    return {r["name"]: FittedModel.load(spark, f"{path}/{r['name']}") for r in spark.read.parquet(f"{path}/index").collect()}


def uniform_from_hash(seed: int, columns: Sequence[str]) -> Column:
    """A repeatable number in [0, 1) from a seeded 64-bit hash of the row's values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def split_quotas(class_counts: dict[str, int], test_fraction: float) -> dict[str, int]:
    """Test rows per class: ceil(f * N) in total, each class within 1 of f * n."""
    total = sum(class_counts.values())
    n_test = math.ceil(test_fraction * total)
    base = {c: math.floor(test_fraction * n) for c, n in class_counts.items()}
    extra = n_test - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(test_fraction * class_counts[c] - base[c]), c))
    for c in order[:max(0, extra)]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, target: str, *, test_fraction: float = 0.2,
                     seed: int = 42, flag_col: str = "is_test") -> DataFrame:
    """Mark an exact per-class share of rows as test rows, repeatably.

    Each row draws a number from a seeded hash of its values; in each class
    the rows with the smallest numbers are the test rows. The cut is found
    from counts per hash range, so no class is ever sorted in one task: only
    the distinct numbers of the one range that straddles the cut are ranked.
    Copies of a row share a number, and where the cut falls among them, as
    many as needed are marked without gathering them.
    """
    spark = df.sparkSession
    cols = df.columns
    counts = {str(r[0]): r[1] for r in df.groupBy(class_label(target)).count().collect()}
    quotas = split_quotas(counts, test_fraction)
    total = max(1, sum(counts.values()))
    n_ranges = int(min(1 << 20, max(1, math.ceil(math.sqrt(total)))))

    keyed = df.withColumn("_class", class_label(target)).withColumn(
        "_u", uniform_from_hash(seed, cols)).withColumn("_range", F.floor(F.col("_u") * n_ranges))
    quota_df = spark.createDataFrame([(c, int(q)) for c, q in quotas.items()], "_class string, _quota long")
    per_range = keyed.groupBy("_class", "_range").agg(F.count("*").alias("_rows"))
    w = Window.partitionBy("_class").orderBy("_range")
    cum = per_range.withColumns({
        "_before": F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_through": F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, 0)),
    }).join(F.broadcast(quota_df), "_class")
    cut = cum.where((F.col("_before") < F.col("_quota")) & (F.col("_through") >= F.col("_quota"))).select(
        "_class", F.col("_range").alias("_cut_range"), (F.col("_quota") - F.col("_before")).alias("_take"))

    marked = keyed.join(F.broadcast(cut), "_class", "left")
    # In the range that straddles the cut, copies of a row share a number and are counted as one.
    numbers = marked.where(F.col("_range") == F.col("_cut_range")).groupBy("_class", "_take", "_u").agg(F.count("*").alias("_rows"))
    upward = Window.partitionBy("_class").orderBy("_u").rowsBetween(Window.unboundedPreceding, -1)
    last = numbers.withColumn("_before", F.coalesce(F.sum("_rows").over(upward), F.lit(0))).where(
        (F.col("_before") < F.col("_take")) & (F.col("_before") + F.col("_rows") >= F.col("_take"))).select(
        "_class", F.col("_u").alias("_last"), (F.col("_take") - F.col("_before")).alias("_copies"))  # one row per class
    placed = marked.drop("_take").join(F.broadcast(last), "_class", "left")
    at_last = F.coalesce(F.col("_u") == F.col("_last"), F.lit(False))
    helper = ["_class", "_u", "_range", "_cut_range", "_last", "_copies"]
    rest = placed.where(~at_last).withColumn(flag_col, F.coalesce(F.col("_u") < F.col("_last"), F.lit(False)))
    return mark_first_copies(placed.where(at_last), flag_col).drop(*helper).unionByName(rest.drop(*helper))


def mark_first_copies(copies: DataFrame, flag_col: str) -> DataFrame:
    """Mark ``_copies`` of the rows of each ``_class``, which are all alike, where they lie.

    Each task numbers its own rows, which follow those of the tasks before it.
    """
    written = materialize(copies.withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("_class", "_part").agg(F.count("*").alias("_rows"))
    starts = parts.select("_class", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    below = Window.partitionBy("_class", "_part").orderBy("_at")
    return written.join(F.broadcast(starts), ["_class", "_part"]).withColumn(
        flag_col, F.col("_before") + F.row_number().over(below) <= F.col("_copies")).drop("_at", "_part", "_before")


def classification_metrics(scored: DataFrame, label: str, predicted: str,
                           group: str | None = None) -> DataFrame:
    """n, accuracy, and support-weighted precision, recall and F1 (0/0 is 0).

    Computed from the confusion counts, which are small, in one pass over
    the scored rows. With ``group``, one row per group value, null included.
    """
    g = [group] if group else []
    lab, pred = class_label(label), class_label(predicted)
    cm = scored.groupBy(*[F.col(c) for c in g], lab.alias("_t"), pred.alias("_p")).agg(F.count("*").alias("_c"))
    true_side = cm.groupBy(*g, F.col("_t").alias("_k")).agg(
        F.sum("_c").alias("_support"), F.sum(F.when(F.col("_t") == F.col("_p"), F.col("_c"))).alias("_tp"))
    pred_side = cm.groupBy(*g, F.col("_p").alias("_k")).agg(F.sum("_c").alias("_pred"))
    cond = true_side["_k"] == pred_side["_k"]
    for c in g:
        cond = cond & true_side[c].eqNullSafe(pred_side[c])
    per_class = true_side.join(pred_side, cond, "left").select(
        *[true_side[c] for c in g], true_side["_support"], F.coalesce(true_side["_tp"], F.lit(0)).alias("_tp"),
        F.coalesce(pred_side["_pred"], F.lit(0)).alias("_pred"))
    p = F.when(F.col("_pred") > 0, F.col("_tp") / F.col("_pred")).otherwise(0.0)
    r = F.when(F.col("_support") > 0, F.col("_tp") / F.col("_support")).otherwise(0.0)
    per_class = per_class.withColumns({"_prec": p, "_rec": r}).withColumn(
        "_f1", F.when(F.col("_prec") + F.col("_rec") > 0,
                      2 * F.col("_prec") * F.col("_rec") / (F.col("_prec") + F.col("_rec"))).otherwise(0.0))
    n = F.sum("_support")
    return per_class.groupBy(*g).agg(
        n.alias("n"),
        (F.sum("_tp") / n).alias("accuracy"),
        (F.sum(F.col("_prec") * F.col("_support")) / n).alias("precision"),
        (F.sum(F.col("_rec") * F.col("_support")) / n).alias("recall"),
        (F.sum(F.col("_f1") * F.col("_support")) / n).alias("f1"),
    )
