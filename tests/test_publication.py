"""Publishing several tables in one step, and the film report as a program."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.__main__ import main
from marquee.catalog import fresh_database
from marquee.operators.dated_tables import overwrite_table
from marquee.operators.publication import publish


def _rows(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def _failing(df):
    return df.withColumn("name", F.raise_error(F.lit("made up to fail")).cast("string"))


def _shown(spark, db, *tables):
    return [sorted((r.name, f"{r.IngestMonth}-{r.IngestDay}") for r in spark.table(f"{db}.{t}").collect()) for t in tables]


def test_all_tables_change_or_none(spark):
    db = fresh_database(spark, "publication_test")
    run = lambda a, b, day, **more: publish(spark, {f"{db}.a": a, f"{db}.b": b}, f"{db}.log", day, **more)
    with pytest.raises(Exception, match="made up to fail"):
        run(_rows(spark, "x"), _failing(_rows(spark, "x")), "2024-01-01")
    assert _shown(spark, db, "a") == [[]]
    run(_rows(spark, "x", "x"), _rows(spark), "2024-01-01")
    before = [[("x", "01-01"), ("x", "01-01")], []]
    assert _shown(spark, db, "a", "b") == before
    with pytest.raises(Exception, match="made up to fail"):
        run(_rows(spark, "y"), _failing(_rows(spark, "y")), "2024-01-02")
    assert _shown(spark, db, "a", "b") == before
    # Outputs may read what they replace.
    run(spark.table(f"{db}.a").select("name").union(_rows(spark, "z")), _rows(spark, "z"), "2024-01-03")
    assert _shown(spark, db, "a", "b") == [[("x", "01-03"), ("x", "01-03"), ("z", "01-03")], [("z", "01-03")]]
    for _ in range(2):
        run(_rows(spark, "w"), _rows(spark, "w"), "2024-01-03")
    # Only the current rows and those before the last run are still stored.
    assert spark.table(f"{db}.a_versions").select("version").distinct().count() == 2


def test_other_run_dates_are_kept_on_request(spark):
    db = fresh_database(spark, "publication_test")
    for name, day in (("a", "2024-02-01"), ("b", "2024-03-01"), ("c", "2024-02-01"), ("c", "2024-02-01")):
        publish(spark, {f"{db}.t": _rows(spark, name)}, f"{db}.log", day, keep_days=True)
    assert _shown(spark, db, "t") == [[("b", "03-01"), ("c", "02-01")]]


def test_tables_of_other_origin_are_not_replaced(spark):
    db = fresh_database(spark, "publication_test")
    _rows(spark, "own").write.saveAsTable(f"{db}.t")
    with pytest.raises(ValueError, match="not published by versions"):
        publish(spark, {f"{db}.t": _rows(spark, "x")}, f"{db}.log", "2024-02-01")
    assert spark.table(f"{db}.t").count() == 1


def test_overwriting_a_dated_table_with_other_columns_or_no_rows(spark):
    table = f"{fresh_database(spark, 'publication_test')}.t"
    overwrite_table(spark, _rows(spark, "a"), table, "2024-01-01")
    overwrite_table(spark, _rows(spark, "b").withColumn("more", F.lit(1)), table, "2024-01-02")
    assert [(r.name, r.more, r.IngestDay) for r in spark.table(table).collect()] == [("b", 1, "02")]
    overwrite_table(spark, spark.table(table).select("name", "more").limit(0), table, "2024-01-03")
    assert spark.table(table).count() == 0


def test_report_program(spark, small_dir, tmp_path, capsys):
    db, arguments = fresh_database(spark, "program_test"), []
    for extract, table in (("titles", "title_basics"), ("ratings", "title_ratings"), ("credits", "title_principals"), ("people", "name_basics"), ("aliases", "title_akas")):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.csv(str(tmp_path / extract), sep="\t", header=True, nullValue="\\N", quote="")
        arguments += [f"--{extract}", str(tmp_path / extract)]
    days = lambda: {r.IngestDay for t in ("top_titles", "top_title_credits", "top_title_aliases") for r in spark.table(f"{db}.{t}").collect()}
    assert main(["report", *arguments, "--run-date", "2024-01-15", "--database", db]) == 0 and days() == {"15"}
    assert spark.table(f"{db}.top_titles").count() == 20
    missing = [a.replace("/credits", "/nowhere") for a in arguments]
    assert main(["report", *missing, "--run-date", "2024-01-16", "--database", db]) == 1 and days() == {"15"}
    assert "nowhere" in capsys.readouterr().err
    assert main(["nightly", *arguments, "--run-date", "2024-01-17", "--database", db]) == 0 and days() == {"17"}
    assert spark.table(f"{db}.credits").count() == spark.read.parquet(f"{small_dir}/title_principals.parquet").count()
    with pytest.raises(SystemExit):
        main(["report", "--run-date", "yesterday"])
