"""Daily rankings kept right when ratings files arrive late or again.

Every date on which ratings files land has a run. It ranks the business days that these
files name, and no others, from what has been delivered until then. A log holds one row for
each run and day, with the ranking it gave; the ranking table holds the latest of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.dated_tables import drop_partitions, session_setting, table_exists
from marquee.operators.distribution import materialize
from marquee.operators.ranking import MEAN, RANK, SCORE, top_k_per_group, with_group_mean, with_score
from marquee.sources.deliveries import DELIVERY_KEY, RATINGS_PREFIX, business_date, parse_ratings

CHANGES = ("run_date", "business_date", "first_time", "titles", "entered", "dropped", "moved")


def _rankings(lines: DataFrame, titles: DataFrame, runs: DataFrame, landed: DataFrame, title_type: str, k: int) -> DataFrame:
    """The top titles of every (run_date, business_date) in ``runs``, from deliveries landed by then."""
    files = landed.select("business_date", *DELIVERY_KEY, F.col("run_date").alias("landed_on"))
    known = runs.join(files, "business_date").filter("landed_on <= run_date")
    known = materialize(known.groupBy("run_date", "business_date", "file_name").agg(F.max("delivered_at").alias("delivered_at")))
    rows = parse_ratings(lines, keep=(*DELIVERY_KEY, "line_no")).filter("tconst IS NOT NULL").join(known, list(DELIVERY_KEY))
    newest = F.max_by(F.struct("averageRating", "numVotes"), F.struct("delivered_at", "line_no", "file_name"))
    rated = rows.groupBy(F.struct("run_date", "business_date").alias("ranking"), "tconst").agg(newest.alias("newest"))
    rated = rated.select("ranking", "tconst", "newest.*").join(titles.filter(F.col("titleType") == title_type).select("tconst"), "tconst")
    top = top_k_per_group(with_score(with_group_mean(materialize(rated), "ranking")), ["ranking"], k)
    return top.select("ranking.*", "tconst", MEAN, SCORE, RANK)


def _changes(states: DataFrame) -> DataFrame:
    """The columns ``CHANGES`` and ``ranks`` for (run_date, business_date, ranks), each compared with the run before."""
    before = F.lag("ranks").over(Window.partitionBy("business_date").orderBy("run_date"))
    states = states.withColumn("first_time", before.isNull()).withColumn("before", F.coalesce(before, F.expr("map_filter(ranks, (t, r) -> false)")))
    count = lambda condition, of="ranks": F.expr(f"CAST(size(map_filter({of}, (t, r) -> {condition})) AS LONG)")
    return states.select(
        "run_date", "business_date", "first_time", F.size("ranks").cast("long").alias("titles"),
        count("NOT map_contains_key(before, t)").alias("entered"),
        count("NOT map_contains_key(ranks, t)", "before").alias("dropped"),
        count("try_element_at(before, t) <> r").alias("moved"), "ranks",
    )


def restate_rankings(
    spark: SparkSession, lines: DataFrame, titles: DataFrame, ranking_table: str, log_table: str, title_type: str = "movie", k: int = 20
) -> DataFrame:
    """Carry out the runs of all landing dates after the last one in the log; returns the log's changes.

    Call it once a date's files have landed; a backlog of many dates is one job. The rankings
    are stored before the log, and the log alone says what a run starts from, so a failed call
    is finished by the next. Without new files nothing changes. Files without a date in their
    name are left out.
    """
    landed = lines.filter(F.col("file_name").startswith(RATINGS_PREFIX)).select(*DELIVERY_KEY).distinct()
    landed = materialize(landed.select(*DELIVERY_KEY, F.to_date("delivered_at").alias("run_date"), business_date().alias("business_date")).filter("business_date IS NOT NULL"))
    runs, logged = landed.select("run_date", "business_date").distinct(), None
    if table_exists(spark, log_table):
        logged = spark.table(log_table)
        last = logged.agg(F.max("run_date")).first()[0]
        runs = runs if last is None else runs.filter(F.col("run_date") > F.lit(last))
    runs = materialize(runs)
    if logged is not None and runs.isEmpty():
        return logged.select(*CHANGES)

    top = materialize(_rankings(lines, titles, runs, landed, title_type, k))
    ranks = top.groupBy("run_date", "business_date").agg(F.map_from_entries(F.collect_list(F.struct("tconst", RANK))).alias("ranks"))  # k entries
    states = runs.join(ranks, ["run_date", "business_date"], "left").withColumn("ranks", F.coalesce("ranks", F.expr("CAST(map() AS MAP<STRING, INT>)")))
    if logged is not None:
        earlier = logged.groupBy("business_date").agg(F.max("run_date").alias("run_date"), F.max_by("ranks", "run_date").alias("ranks"))
        states = states.unionByName(earlier)
    changes = materialize(_changes(states).join(runs, ["run_date", "business_date"], "left_semi"))

    newest = materialize(changes.groupBy("business_date").agg(F.max("run_date").alias("run_date"), F.max_by("titles", "run_date").alias("titles")))
    current = top.join(newest.select("business_date", "run_date"), ["business_date", "run_date"]).select("tconst", MEAN, SCORE, RANK, "business_date")
    if not table_exists(spark, ranking_table):
        current.write.partitionBy("business_date").saveAsTable(ranking_table)
    else:
        with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            current.write.insertInto(ranking_table, overwrite=True)
        emptied = {str(r.business_date) for r in newest.filter("titles = 0").collect()}  # business days
        drop_partitions(spark, ranking_table, lambda partition: partition["business_date"] in emptied)
    changes.write.mode("append").saveAsTable(log_table)
    return spark.table(log_table).select(*CHANGES)
