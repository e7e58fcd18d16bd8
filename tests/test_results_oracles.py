"""Results-log jobs against DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from wearcast.plans import results
from wearcast.sources import raw_files, sinks

CASES = [
    (results.dedupe_results, results.DISTINCT_RESULTS_SQL),
    (results.best_configuration, results.BEST_CONFIGURATION_SQL),
    (results.best_pooled_configuration, results.BEST_POOLED_CONFIGURATION_SQL),
    (results.best_model_per_config, results.BEST_MODEL_PER_CONFIG_SQL),
    (results.result_surface, results.RESULT_SURFACE_SQL),
    (results.compare_runs, results.COMPARE_RUNS_SQL),
    (results.second_stage_wins, results.SECOND_STAGE_WINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_medium_scale(spark, medium, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_export_formats_six_decimals(spark, odd):
    rows = results.export_results_csv(spark, odd).collect()
    con = duck(odd)
    n = con.sql("SELECT count(*) FROM (SELECT DISTINCT * FROM experiment_log)").fetchall()[0][0]
    assert len(rows) == n
    for r in rows:
        for c in results.METRIC_COLUMNS:
            v = r[c]
            assert v == "" or (len(v.split(".")[1]) == 6 and "," not in v)


def test_any_text_survives_export_and_reload(spark, tmp_path):
    # Made-up names with everything that CSV treats as special.
    names = ['a,b', 'say "x"', '"', "back\\slash", 'end\\"', "two\nlines", "cr\r\nlf", "  edge ", "", "#no comment", "\t", None]
    rows = [(n, "pooled", i if i % 2 else None, i / 7) for i, n in enumerate(names)]
    table = spark.createDataFrame(rows, "multiclass_model string, scope string, cohort int, combined_mcc double")
    text = table.select(F.coalesce("multiclass_model", F.lit("")).alias("multiclass_model"), "scope",
                        F.coalesce(F.col("cohort").cast("string"), F.lit("")).alias("cohort"), results.format_metric("combined_mcc").alias("combined_mcc"))
    sinks.write_csv(text, str(tmp_path / "r.csv"))
    got = raw_files.read_results_csv(spark, str(tmp_path / "r.csv"))
    assert got.schema.simpleString() == raw_files.RESULTS_SCHEMA.simpleString()
    key = lambda r: r[3]
    assert sorted([(r.multiclass_model, r.scope, r.cohort, r.combined_mcc) for r in got.collect()], key=key) == [
        (n or "", "pooled", c, round(m, 6)) for n, _, c, m in rows]
    assert {r.run_name for r in got.collect()} == {None}


def test_reloaded_results_export_the_same_text(spark, odd):
    got, log = results.reload_results(spark, odd), spark.read.parquet(f"{odd}/experiment_log.parquet")
    assert dict(got.dtypes) == dict(log.dtypes) and got.columns == log.columns
    text = got.select(*[(results.format_metric(c) if c in results.METRIC_COLUMNS else F.coalesce(F.col(c).cast("string"), F.lit(""))).alias(c) for c in got.columns])
    exported = results.export_results_csv(spark, odd)
    assert text.exceptAll(exported).count() == exported.exceptAll(text).count() == 0
