"""Jobs that train, select, save and apply the two-stage classifier.

Training rows come from the feature table with its stratified split; the
split table is checkpointed to the shared folder once because every fit and
scoring pass reads it again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from wearcast.config import SWEEP_RATES, SWEEP_WINDOWS, FeatureSpec
from wearcast.ml import stages as S
from wearcast.ml.importance import stage_importance
from wearcast.operators import metrics as M
from wearcast.operators import sampling
from wearcast.operators.features import feature_names, lagged_features, minmax_scale, resample
from wearcast.plans import common
from wearcast.plans.features import features
from wearcast.session import ensure_checkpoint_dir, work_dir
from wearcast.sources import sinks


def split_features(spark: SparkSession, root: str, spec: FeatureSpec = FeatureSpec(), seed: int = 42) -> DataFrame:
    """The feature table with its split column, stored once in the shared checkpoint folder.

    Training reads it many times.  It is not cached first: a cached table keeps every shuffle
    partition however small, and each level of a tree would pay for a task on each.
    """
    ensure_checkpoint_dir(spark)
    return sampling.stratified_split(features(spark, root, spec), seed).checkpoint()


# Models trained at a time; the levels of one tree are short jobs that leave most cores idle.
MODELS_AT_ONCE = 4


GATE_TREE_COLUMNS = "threshold double, n_test bigint, binary_accuracy double, binary_precision double, " \
    "binary_recall double, binary_f1 double, binary_mcc double, n_leaves int"
GATE_FOREST_COLUMNS = GATE_TREE_COLUMNS.replace("n_leaves", "n_trees")
REFINER_COLUMNS = "n_test bigint, n_classes int, multiclass_accuracy double, multiclass_precision double, " \
    "multiclass_recall double, multiclass_f1 double, multiclass_mcc double"


def _null_row(spark: SparkSession, schema: str, **known) -> DataFrame:
    """The result row of a stage that had nothing to train on: known counts, null metrics."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(known.get(n) for n in names)], schema)


def _one_row(spark: SparkSession, values: dict, metrics_df: DataFrame) -> DataFrame:
    lit = [F.lit(v).alias(k) for k, v in values.items()]
    return metrics_df.drop("stage").select(*lit, "*")


def train_gate_tree(spark: SparkSession, root: str, out: str | None = None, params: dict | None = None) -> DataFrame:
    """Fit the class-balanced decision-tree gate; report its test metrics.

    The gate is saved with its calibrated threshold under ``out`` (or a
    fresh folder under the shared checkpoint folder).
    """
    split = split_features(spark, root)
    feats = feature_names(split)
    test = split.filter(F.col("split") == "test")
    try:
        gate = S.fit_gate(split, feats, "decision_tree", params)
    except S.EmptyTrainingData:
        return _null_row(spark, GATE_TREE_COLUMNS, n_test=test.count())
    gate.save(spark, out or work_dir(spark, "gate-tree"))
    m = S.binary_test_metrics(gate.score(test), gate.threshold)
    row = _one_row(spark, {"threshold": gate.threshold, "n_test": test.count()}, m)
    return row.withColumn("n_leaves", F.lit(gate.num_leaves).cast("int")).select(
        F.col("threshold").cast("double"), F.col("n_test").cast("long"), "binary_accuracy", "binary_precision",
        "binary_recall", "binary_f1", "binary_mcc", "n_leaves")


def train_gate_forest(spark: SparkSession, root: str, out: str | None = None, params: dict | None = None) -> DataFrame:
    """Fit the gate as a class-balanced random forest; report its test metrics."""
    split = split_features(spark, root)
    feats = feature_names(split)
    p = {**S.DEFAULT_PARAMS["random_forest"], **(params or {})}
    test = split.filter(F.col("split") == "test")
    try:
        gate = S.fit_gate(split, feats, "random_forest", p)
    except S.EmptyTrainingData:
        return _null_row(spark, GATE_FOREST_COLUMNS, n_test=test.count())
    gate.save(spark, out or work_dir(spark, "gate-forest"))
    m = S.binary_test_metrics(gate.score(test), gate.threshold)
    row = _one_row(spark, {"threshold": gate.threshold, "n_test": test.count()}, m)
    return row.withColumn("n_trees", F.lit(gate.num_trees).cast("int")).select(
        F.col("threshold").cast("double"), F.col("n_test").cast("long"), "binary_accuracy", "binary_precision",
        "binary_recall", "binary_f1", "binary_mcc", "n_trees")


def _train_refiner(spark: SparkSession, root: str, family: str, out: str | None, params: dict | None) -> DataFrame:
    split = split_features(spark, root)
    feats = feature_names(split)
    test = split.filter((F.col("split") == "test") & (F.col("binary_label") == 1))
    try:
        ref = S.fit_refiner(split, feats, family, params)
    except S.EmptyTrainingData:
        return _null_row(spark, REFINER_COLUMNS, n_test=test.count(), n_classes=0)
    S.save_trees(ref.model, spark, out or work_dir(spark, f"refiner-{family}"))
    m = S.multiclass_test_metrics(ref.predict(test))
    row = _one_row(spark, {"n_test": test.count(), "n_classes": len(ref.labels)}, m)
    return row.select(F.col("n_test").cast("long"), F.col("n_classes").cast("int"), "multiclass_accuracy",
                      "multiclass_precision", "multiclass_recall", "multiclass_f1", "multiclass_mcc")


def train_refiner_forest(spark: SparkSession, root: str, out: str | None = None, params: dict | None = None) -> DataFrame:
    """Fit the second-stage random forest on truly positive rows; report test metrics."""
    return _train_refiner(spark, root, "random_forest", out, params)


def train_refiner_extra_trees(spark: SparkSession, root: str, out: str | None = None,
                              params: dict | None = None) -> DataFrame:
    """Fit the second stage as extremely randomised trees; report test metrics."""
    return _train_refiner(spark, root, "extra_trees", out, params)


MODEL_NAMES = {"decision_tree": "DecisionTree", "random_forest": "RandomForest", "extra_trees": "ExtraTrees"}


def _test_mcc(ref: S.Refiner, split: DataFrame) -> float:
    test = split.filter((F.col("split") == "test") & (F.col("binary_label") == 1))
    row = S.multiclass_test_metrics(ref.predict(test)).collect()
    return float(row[0]["multiclass_mcc"]) if row else float("-inf")


def train_two_stage(split: DataFrame, feats: list[str], gate_family: str = "decision_tree",
                    candidates=S.REFINER_FAMILIES, params: dict | None = None) -> S.TwoStageModel | None:
    """Fit the gate on all train rows and each refiner candidate on positive
    train rows; keep the candidate with the best test MCC (ties to the first).
    None if the train rows lack one of the two classes."""
    params = params or {}
    try:
        gate = S.fit_gate(split, feats, gate_family, params.get(gate_family))
    except S.EmptyTrainingData:
        return None
    best, best_mcc = None, float("-inf")
    for fam in candidates:
        ref = S.fit_refiner(split, feats, fam, params.get(fam))
        mcc = _test_mcc(ref, split)
        if best is None or mcc > best_mcc:
            best, best_mcc = ref, mcc
    return S.TwoStageModel(gate, best)


SPLIT_COMPARISON = ("split_kind string, select_on string, n_train long, n_validation long, n_test long, n_seen_series long, multiclass_model string, "
                    "binary_threshold double, binary_mcc double, multiclass_mcc double, combined_accuracy double, combined_f1 double, combined_mcc double")


def compare_splits(feats_df: DataFrame, candidates=S.REFINER_FAMILIES, params: dict | None = None, seed: int = 42) -> DataFrame:
    """Quality of the two-stage system by how rows are split and which part picks the second stage.

    ``split_kind`` 'row' deals single rows to the parts, so a series' neighbouring rows may stand in several;
    'series' deals whole series.  The best candidate is picked by its MCC on positive rows of the
    ``select_on`` part.  Always four rows; a metric that cannot be had is null.
    """
    spark = feats_df.sparkSession
    ensure_checkpoint_dir(spark)
    feats_df = feats_df.checkpoint()
    names = feature_names(feats_df)

    def compare(kind: str) -> list[tuple]:
        if kind == "row":
            split = sampling.stratified_split(feats_df, seed).checkpoint()
        else:
            split = feats_df.join(sampling.series_split(feats_df, seed).select("series_id", "split"), "series_id").checkpoint()
        return _compare_selection(split, names, kind, candidates, params or {})

    with ThreadPoolExecutor(max_workers=2) as pool:
        row, series = pool.map(compare, ("row", "series"))
    return spark.createDataFrame(row + series, SPLIT_COMPARISON)


def _compare_selection(split: DataFrame, names: list[str], kind: str, candidates, params: dict) -> list[tuple]:
    from wearcast.plans.scores import _cohort_results

    spark = split.sparkSession
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    known = [sizes.get(p, 0) for p in ("train", "validation", "test")]
    in_part = [F.max(F.col("split") == p).alias(p) for p in ("train", "test")]
    known.append(split.groupBy("series_id").agg(*in_part).where("train and test").count())
    config = {"run_name": kind, "sample_rate": "", "window_minutes": 0, "cohort": 0}
    try:
        gate = S.fit_gate(split, names, "decision_tree", params.get("decision_tree"))
    except S.EmptyTrainingData:
        gate = None
    found = []
    for family in candidates:
        try:
            refiner = S.fit_refiner(split, names, family, params.get(family))
        except S.EmptyTrainingData:
            continue
        scores = {}
        for part in ("test", "validation"):
            scored = S.multiclass_test_metrics(refiner.predict(split.where((F.col("split") == part) & (F.col("binary_label") == 1)))).collect()
            scores[part] = scored[0]["multiclass_mcc"] if scored else None
        found.append((family, refiner, scores))
    out, results = [], {}
    for part in ("test", "validation"):
        family, refiner, scores = max(found, key=lambda f: -2.0 if f[2][part] is None else f[2][part], default=("", None, {}))
        if gate and refiner and family not in results:
            results[family] = _cohort_results(scored_rows(S.TwoStageModel(gate, refiner), split, config)).collect()
        row = (results.get(family) or [None])[0]
        binary = row or (S.binary_test_metrics(gate.score(split.where("split = 'test'")), gate.threshold).collect() or [None])[0] if gate else None
        combined = [row[f"combined_{m}"] if row else None for m in ("accuracy", "f1", "mcc")]
        out.append((kind, part, *known, MODEL_NAMES.get(family, ""), gate.threshold if gate else None, binary["binary_mcc"] if binary else None,
                    scores.get("test"), *combined))
    return out


def compare_split_strategies(spark: SparkSession, root: str, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """How far quality falls on animals never seen in training, and whether picking models on test rows flatters it."""
    return compare_splits(features(spark, root, spec))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """How far each stage's test MCC falls once one feature's values are dealt out at random, for every feature."""
    split = split_features(spark, root)
    return stage_importance(split, feature_names(split))


def scored_rows(model: S.TwoStageModel, split: DataFrame, config: dict) -> DataFrame:
    """Validation and test rows scored by both stages, as logged model scores."""
    rows = split.filter(F.col("split").isin("validation", "test"))
    scored = model.refiner.predict(model.gate.score(rows))
    return scored.select(*[F.lit(v).alias(k) for k, v in config.items()], "split", "series_id", "ts", "label",
                         "gate_score", "refiner_class")


def _cohort_fits(spark: SparkSession, feats_df: DataFrame, spec: FeatureSpec, run_name: str, limit: int,
                 candidates, model_dir: str | None, params: dict | None = None, seed: int = 42):
    """Models by cohort, and the scored validation and test rows of all cohorts.

    Rows are stored by cohort, so that each one reads only its own, and a few cohorts are trained at a time.
    """
    ensure_checkpoint_dir(spark)
    feats_df = feats_df.checkpoint()
    cohorts = sampling.assign_cohorts(feats_df, limit).select("series_id", "cohort").checkpoint()
    names, stored = feature_names(feats_df), work_dir(spark, "cohort-rows")
    sinks.write_partitioned(feats_df.join(cohorts, "series_id"), stored, "cohort", "series_id")

    def train(cohort: int) -> tuple[S.TwoStageModel | None, DataFrame | None]:
        rows = spark.read.parquet(stored).where(F.col("cohort") == cohort).drop("cohort")
        split = sampling.stratified_split(rows, seed).checkpoint()
        model = train_two_stage(split, names, candidates=candidates, params=params)
        if model is None:
            return None, None
        if model_dir:
            model.save(spark, f"{model_dir}/cohort={cohort}")
        config = {"run_name": run_name, "sample_rate": spec.rate, "window_minutes": spec.window_minutes, "cohort": cohort}
        return model, scored_rows(model, split, config).checkpoint()

    ids = [r[0] for r in cohorts.select("cohort").distinct().orderBy("cohort").collect()]
    with ThreadPoolExecutor(max_workers=MODELS_AT_ONCE) as pool:
        trained = dict(zip(ids, pool.map(train, ids), strict=True))
    scores = [found for _, found in trained.values() if found is not None]
    return {c: model for c, (model, _) in trained.items()}, reduce(DataFrame.unionByName, scores) if scores else spark.createDataFrame([], SCORE_ROWS)


SCORE_ROWS = ("run_name string, sample_rate string, window_minutes int, cohort int, split string, "
              "series_id string, ts timestamp, label int, gate_score double, refiner_class int")


def cohort_results_from_scores(scores: DataFrame, models: dict[int, S.TwoStageModel | None]) -> DataFrame:
    """A row for each cohort, with the names of its models; one that could not be trained
    has blank names and null metrics."""
    from wearcast.plans.scores import _cohort_results

    names = scores.sparkSession.createDataFrame(
        [(c, MODEL_NAMES[m.gate.family] if m else "", MODEL_NAMES[m.refiner.family] if m else "") for c, m in models.items()],
        "cohort int, binary_model string, multiclass_model string")
    return names.join(_cohort_results(scores), "cohort", "left")


def fit_two_stage(spark: SparkSession, root: str, out: str | None = None, limit: int = 500_000,
                  candidates=S.REFINER_FAMILIES, spec: FeatureSpec = FeatureSpec(), run_name: str = "two_stage") -> DataFrame:
    """Per cohort: fit the gate and the refiner candidates, select, chain, score.

    Models go to ``out/models/cohort=<c>`` (gate, threshold and refiner
    together), the cohort results to ``out/results`` and the scored
    validation and test rows to ``out/scores``.
    """
    base = out or work_dir(spark, "two-stage")
    models, scores = _cohort_fits(spark, features(spark, root, spec), spec, run_name, limit, candidates,
                                  f"{base}/models")
    cols = [f"{s}_{m}" for s in M.STAGES for m in M.METRIC_NAMES]
    df = cohort_results_from_scores(scores, models).select("cohort", "binary_model", "multiclass_model", "binary_threshold", *cols)
    sinks.write_table(df, f"{base}/results")
    sinks.write_table(scores, f"{base}/scores")
    return df


def best_saved_model(spark: SparkSession, fitted: str) -> str | None:
    """Where ``fit_two_stage`` saved the cohort model of best combined MCC under ``fitted``; None if no cohort could be trained."""
    trained = spark.read.parquet(f"{fitted}/results").where("binary_model <> ''")
    best = trained.orderBy(F.desc_nulls_last("combined_mcc"), "cohort").first()
    return f"{fitted}/models/cohort={best['cohort']}" if best else None


def as_background(feats_df: DataFrame) -> DataFrame:
    """Scores of rows for which no model could be trained: the gate never fires."""
    return feats_df.select("series_id", "ts", F.lit(0.0).alias("gate_score"), F.lit(False).alias("gate_fires"),
                           F.lit(M.BACKGROUND).cast("int").alias("prediction"))


def score_series(spark: SparkSession, root: str, fitted: str | None = None) -> DataFrame:
    """Score every feature row with the best model that ``fit_two_stage`` saved under ``fitted``.

    Without ``fitted`` the models are first trained on the same tables and saved.  If no
    cohort could be trained, every row counts as background with gate score 0.
    """
    feats_df = features(spark, root)
    if fitted is None:
        fitted = work_dir(spark, "two-stage")
        fit_two_stage(spark, root, fitted)
    path = best_saved_model(spark, fitted)
    if path is None:
        return as_background(feats_df)
    model = S.TwoStageModel.load(spark, path)
    return model.transform(feats_df).select("series_id", "ts", "gate_score", "gate_fires", "prediction")


def model_footprint(spark: SparkSession, root: str, fitted: str | None = None) -> DataFrame:
    """Stored size and node count of each stage that ``fit_two_stage`` saved under ``fitted``, beside its test MCC.

    Without ``fitted`` the models are first trained and saved.
    """
    if fitted is None:
        fitted = work_dir(spark, "footprint")
        fit_two_stage(spark, root, fitted)
    res, models_dir = spark.read.parquet(f"{fitted}/results"), f"{fitted}/models"
    # The folder of models is missing if no cohort could be trained, so files are listed from the one above.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(fitted) \
        .where(F.col("path").contains("/models/cohort=")).select("path", "length")
    sized = files.select(
        F.regexp_extract("path", r"cohort=(\d+)", 1).cast("int").alias("cohort"),
        F.regexp_extract("path", r"cohort=\d+/([a-z]+)/", 1).alias("stage_dir"), "length")
    sizes = sized.filter(F.col("stage_dir").isin("gate", "refiner")).groupBy("cohort", "stage_dir").agg(
        (F.sum("length") / F.lit(1024.0)).alias("size_kb"))
    nodes = []
    for (c,) in res.where("binary_model != ''").select("cohort").collect():
        m = S.TwoStageModel.load(spark, f"{models_dir}/cohort={c}")
        nodes.append((c, "gate", m.gate.family, m.gate.num_nodes))
        nodes.append((c, "refiner", m.refiner.family, m.refiner.num_nodes))
    node_df = spark.createDataFrame(nodes, "cohort int, stage_dir string, family string, n_nodes int")
    quality = res.select("cohort", F.col("binary_mcc").alias("gate_mcc"), F.col("multiclass_mcc").alias("refiner_mcc"))
    return node_df.join(sizes, ["cohort", "stage_dir"], "left").join(quality, "cohort").select(
        "cohort", F.col("stage_dir").alias("stage"),
        "family", "size_kb", "n_nodes",
        F.when(F.col("stage_dir") == "refiner", F.col("refiner_mcc")).otherwise(F.col("gate_mcc")).alias("mcc"))


# Search spaces of the hyperparameter search, per model family.
SEARCH_SPACE = {
    "decision_tree": {"max_depth": (200, 300), "max_features": ("sqrt", "log2", "all"),
                      "max_leaf_nodes": (600, 1000), "min_samples_split": (2, 20)},
    "random_forest": {"num_trees": (10, 100), "max_depth": (5, 150), "max_features": ("sqrt", "log2", "all"),
                      "min_samples_split": (2, 20)},
    "extra_trees": {"num_trees": (10, 100), "max_depth": (5, 150), "max_features": ("sqrt", "log2", "all")},
}


def draw_params(family: str, trial: int, seed: int = 42) -> dict:
    """A seeded random draw from the family's search space (integer ranges inclusive)."""
    rng = np.random.default_rng([seed, list(SEARCH_SPACE).index(family), trial])
    out = {}
    for name, space in SEARCH_SPACE[family].items():
        if isinstance(space[0], str):
            out[name] = space[int(rng.integers(len(space)))]
        else:
            out[name] = int(rng.integers(space[0], space[1] + 1))
    return out


def _holdout_mcc(family: str, params: dict, data: DataFrame, feats: list[str]) -> float | None:
    """Unweighted holdout MCC of one trial (binary truth for the gate, class otherwise);
    None if the fit rows lack a class that the family needs."""
    fit_rows = data.withColumn("split", F.when(F.col("split") == "fit", "train").otherwise("test"))
    test = fit_rows.filter(F.col("split") == "test")
    try:
        if family == "decision_tree":
            pred = S.fit_gate(fit_rows, feats, family, params).score(test).select(
                F.lit("binary").alias("stage"), F.col("binary_label").alias("truth"),
                (F.col("gate_score") > 0.5).cast("int").alias("prediction"))
        else:
            ref = S.fit_refiner(fit_rows, feats, family, params)
            pred = ref.predict(test.filter(F.col("binary_label") == 1)).select(
                F.lit("multi").alias("stage"), F.col("label").alias("truth"), F.col("refiner_class").alias("prediction"))
    except S.EmptyTrainingData:
        return None
    row = M.metrics(M.cells(pred, []), [], None, "support").collect()
    return float(row[0]["mcc"]) if row else None


def search_params(feats_df: DataFrame, trials: int = 15, seed: int = 42,
                  parallelism: int = 4) -> list[tuple[str, int, dict, float | None]]:
    """``(family, trial, params, holdout MCC)`` of a seeded random search on a few whole series.

    Trials run as concurrent Spark jobs from a small thread pool, like MLlib's tuning
    ``parallelism``.
    """
    ensure_checkpoint_dir(feats_df.sparkSession)
    data = sampling.stratified_holdout(sampling.sample_series(feats_df, 5, seed), seed).checkpoint()
    feats = feature_names(feats_df)
    jobs = [(fam, t, draw_params(fam, t, seed)) for fam in SEARCH_SPACE for t in range(trials)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(lambda j: _holdout_mcc(j[0], j[2], data, feats), jobs))
    return [(*j, s) for j, s in zip(jobs, scores, strict=True)]


def best_params(found: list[tuple[str, int, dict, float | None]]) -> dict[str, dict]:
    """Each family's parameters of highest score, ties to the first trial; none if no trial has a score."""
    best: dict[str, tuple[float, dict]] = {}
    for family, _, params, score in found:
        if score is not None and (family not in best or score > best[family][0]):
            best[family] = (score, params)
    return {family: params for family, (_, params) in best.items()}


def tune_hyperparameters(spark: SparkSession, root: str, out: str | None = None, trials: int = 15,
                         seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Seeded random search per family on the sampled series, by holdout MCC.

    With ``out`` the trials table goes to ``out/trials`` and the best parameters per
    family to ``out/best``.
    """
    rows = [(fam, t, {k: str(v) for k, v in p.items()}, s) for fam, t, p, s in search_params(features(spark, root), trials, seed, parallelism)]
    df = spark.createDataFrame(rows, "family string, trial int, params map<string,string>, holdout_mcc double")
    from pyspark.sql import Window

    w = Window.partitionBy("family").orderBy(F.col("holdout_mcc").desc_nulls_last(), "trial")
    df = df.withColumn("is_best", F.row_number().over(w) == 1)
    if out:
        sinks.write_table(df, f"{out}/trials")
        sinks.write_json_lines(df.filter("is_best").select("family", "params", "holdout_mcc").coalesce(1), f"{out}/best")
    return df


LOG_METRICS = [f"{s}_{m}" for s in M.STAGES for m in M.METRIC_NAMES]


def _saved_size_kb(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    return files.filter(F.col("path").rlike("/gate/")).groupBy(
        F.regexp_extract("path", r"cohort=(\d+)", 1).cast("int").alias("cohort")).agg(
        (F.sum("length") / F.lit(1024.0)).alias("binary_size_kb"))


SWEEP_COLUMNS = ["run_name", "scope", "cohort", "sample_rate", "window_minutes", "binary_model",
                 *[f"binary_{m}" for m in M.METRIC_NAMES], "binary_threshold", "binary_size_kb", "multiclass_model",
                 *[f"{s}_{m}" for s in ("multiclass", "combined") for m in M.METRIC_NAMES]]


def run_sweep(spark: SparkSession, root: str, out: str | None = None, rates=SWEEP_RATES, windows=SWEEP_WINDOWS,
              limit_rows: int = 1_000_000, candidates=S.REFINER_FAMILIES, run_name: str = "sweep", trials: int = 15) -> DataFrame:
    """Tune, train and score the two-stage system for every sample rate and look-back window.

    Returns both results tables in one frame, in the results-log layout:
    one row per configuration and cohort (scope 'cohort') and one pooled row
    per configuration (scope 'pooled').  A sweep that was stopped goes on under the same ``out``: configurations
    whose results are stored there are not trained again.  Each configuration is tuned by ``trials`` draws
    per model family, and its cohorts are trained with the best parameters.  Series are
    labelled once and resampled once per rate.  A cohort closes after ``limit_rows / Hz`` rows.
    """
    ensure_checkpoint_dir(spark)
    base = out or work_dir(spark, "sweep")
    labelled = common.labelled(spark, root).checkpoint()
    done = finished_configurations(spark, f"{base}/results")
    for rate in rates:
        if all((rate, w) in done for w in windows):
            continue
        first = FeatureSpec(rate=rate)
        buckets = resample(labelled, first.bucket_us, first.channels).withColumnRenamed("bucket_start", "ts")
        buckets = minmax_scale(buckets, first.scaled).checkpoint()
        for window in windows:
            if (rate, window) in done:
                continue
            spec = FeatureSpec(rate=rate, window_minutes=window)
            part = _sweep_results(spark, lagged_features(buckets, spec), spec, run_name, int(limit_rows / spec.hz), candidates,
                                  f"{base}/models/rate={rate}/window={window}", trials)
            sinks.write_table(part, f"{base}/results/rate={rate}/window={window}")
    return spark.read.parquet(f"{base}/results").select(*SWEEP_COLUMNS)


def finished_configurations(spark: SparkSession, path: str) -> set[tuple[str, int]]:
    """Rate and window of each configuration whose results were written completely."""
    try:
        marks = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    except AnalysisException:  # no sweep has begun there
        return set()
    # Spark moves files to their place only when all of a table's tasks have ended.
    config = marks.where(~F.col("path").contains("/_temporary/")).select(
        F.regexp_extract("path", "/rate=([^/]+)/", 1), F.regexp_extract("path", r"/window=(\d+)/", 1).cast("int")).distinct()
    return {tuple(r) for r in config.collect()}


def _sweep_results(spark: SparkSession, feats_df: DataFrame, spec: FeatureSpec, run_name: str, limit: int, candidates,
                   model_dir: str, trials: int) -> DataFrame:
    """The cohort rows and the pooled row of one configuration."""
    from wearcast.plans.scores import _pooled

    params = best_params(search_params(feats_df, trials))
    models, scores = _cohort_fits(spark, feats_df, spec, run_name, limit, candidates, model_dir, params)
    config = {"run_name": F.lit(run_name), "sample_rate": F.lit(spec.rate), "window_minutes": F.lit(spec.window_minutes)}
    cohort = cohort_results_from_scores(scores, models).withColumns({**config, "scope": F.lit("cohort")})
    trained = [m for m in models.values() if m]
    if trained:
        cohort = cohort.join(_saved_size_kb(spark, model_dir), "cohort", "left")
    else:
        cohort = cohort.withColumn("binary_size_kb", F.lit(None).cast("double"))
    # An aggregate without groups gives one row even if no cohort could be trained.
    pooled = _pooled(scores)[1].agg(*[F.first(c).alias(c) for c in LOG_METRICS]).withColumns({
        **config, "scope": F.lit("pooled"), "cohort": F.lit(None).cast("int"),
        "binary_model": F.lit(MODEL_NAMES[trained[0].gate.family] if trained else ""),
        "multiclass_model": F.lit(MODEL_NAMES[trained[0].refiner.family] if trained else ""),
        "binary_threshold": F.lit(None).cast("double"), "binary_size_kb": F.lit(None).cast("double")})
    return cohort.select(*SWEEP_COLUMNS).unionByName(pooled.select(*SWEEP_COLUMNS))
