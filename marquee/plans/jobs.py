"""Job entry points over a catalogue snapshot folder.

Each function takes the session and a folder holding one parquet dataset per
catalogue table (``title_basics.parquet``, ``title_ratings.parquet``, ...) and
returns the job's result as a DataFrame, without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.catalog import fresh_database, read_table, work_folder
from marquee.operators import quality
from marquee.operators.ranking import RATING_WEIGHTED
from marquee.plans import report, report_audits


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _top(spark: SparkSession, folder: str) -> DataFrame:
    titles, ratings = _tables(spark, folder, "title_basics", "title_ratings")
    return report.top_titles(titles, ratings)


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rated movies with the highest votes-per-rating score."""
    return _top(spark, folder)


def top_titles_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The top titles in rank order, as printed for the run log."""
    return report.preview_top_titles(_top(spark, folder))


def top_title_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Every credit of the top titles whose person is known."""
    credits, people = _tables(spark, folder, "title_principals", "name_basics")
    return report.top_title_credits(_top(spark, folder), credits, people)


def top_title_credits_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 200 report credits by rank and credit position."""
    return report.preview_credits(top_title_credits(spark, folder))


def top_title_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Every alternate title of the top titles."""
    (aliases,) = _tables(spark, folder, "title_akas")
    return report.top_title_aliases(_top(spark, folder), aliases)


def top_title_aliases_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1000 report aliases by rank and alias position."""
    return report.preview_aliases(top_title_aliases(spark, folder))


def rated_movie_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated movie with the mean vote count, its score and its overall rank."""
    titles, ratings = _tables(spark, folder, "title_basics", "title_ratings")
    return report.rated_movie_scores(titles, ratings)


def title_type_mean_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vote count of rated titles per title type."""
    titles, ratings = _tables(spark, folder, "title_basics", "title_ratings")
    return report_audits.title_type_mean_votes(titles, ratings)


def top_titles_by_rating_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 rated movies under (votes / mean votes) x rating, which rewards high ratings."""
    titles, ratings = _tables(spark, folder, "title_basics", "title_ratings")
    return report.top_titles(titles, ratings, rule=RATING_WEIGHTED)


def top_titles_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 rated titles of every type, scored against the type's own mean."""
    titles, ratings = _tables(spark, folder, "title_basics", "title_ratings")
    return report_audits.top_titles_per_type(titles, ratings)


def top_titles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 rated movies of every genre by the report score."""
    titles, ratings = _tables(spark, folder, "title_basics", "title_ratings")
    return report_audits.top_titles_per_genre(titles, ratings)


def most_credited_people_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Known people ranked by their credits on the top titles."""
    credits, people = _tables(spark, folder, "title_principals", "name_basics")
    return report_audits.most_credited_people(_top(spark, folder), credits, people)


def dropped_top_title_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credits of the top titles dropped from the report because the person is unknown."""
    credits, people = _tables(spark, folder, "title_principals", "name_basics")
    return report_audits.dropped_top_title_credits(_top(spark, folder), credits, people)


def top_title_people_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Known people and credits per top title and credit category."""
    credits, people = _tables(spark, folder, "title_principals", "name_basics")
    return report_audits.top_title_people_roles(_top(spark, folder), credits, people)


def people_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Credit, title and category counts for every person id in the credits."""
    credits, people = _tables(spark, folder, "title_principals", "name_basics")
    return quality.people_credit_counts(credits, people)


def alias_counts_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Alias and region counts per aliased title, and whether the title is known."""
    aliases, titles = _tables(spark, folder, "title_akas", "title_basics")
    return quality.alias_counts_per_title(aliases, titles)


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of titles missing from the title extract."""
    ratings, titles = _tables(spark, folder, "title_ratings", "title_basics")
    return quality.orphan_ratings(ratings, titles)


def orphan_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credits whose title or person is missing."""
    credits, titles, people = _tables(spark, folder, "title_principals", "title_basics", "name_basics")
    return quality.orphan_credits(credits, titles, people)


def duplicate_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows of the credit and alias extracts."""
    credits, aliases = _tables(spark, folder, "title_principals", "title_akas")
    return quality.duplicate_row_counts(credits, aliases)


def known_for_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Known-for lists split into entries and checked against the titles."""
    people, titles = _tables(spark, folder, "name_basics", "title_basics")
    return quality.known_for_resolution(people, titles)


def stamp_load_date(spark: SparkSession, folder: str, run_instant: str = "2024-03-05 06:00:00.000") -> DataFrame:
    """The ratings stamped with a run instant's zero-padded year, month and day."""
    from marquee.operators.dated_tables import stamp_load_date as stamp

    return stamp(read_table(spark, folder, "title_ratings"), run_instant)


def clean_settings(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned value per job-settings key, the latest setting winning."""
    from marquee.operators.settings import clean_settings as clean

    return clean(read_table(spark, folder, "job_settings"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_lines")


def count_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and expected data lines of every delivered file."""
    from marquee.plans import deliveries

    return deliveries.count_file_lines(_lines(spark, folder))


def parse_ratings_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered ratings line, parsed permissively, with its delivery."""
    from marquee.plans import deliveries

    return deliveries.parse_ratings_deliveries(_lines(spark, folder))


def parse_basics_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered title line, parsed permissively, with its delivery."""
    from marquee.plans import deliveries

    return deliveries.parse_basics_deliveries(_lines(spark, folder))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed delivered ratings lines with the reason."""
    from marquee.plans import deliveries

    return deliveries.quarantine_malformed_lines(_lines(spark, folder))


def validate_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Header check, data lines and malformed lines of every delivered file."""
    from marquee.plans import deliveries

    return deliveries.validate_delivery_files(_lines(spark, folder))


def latest_rating_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """The newest delivered rating and votes of every title."""
    from marquee.plans import deliveries

    return deliveries.latest_rating_per_title(_lines(spark, folder))


def upsert_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings extract merged with the newest delivered ratings."""
    from marquee.plans import deliveries

    delivered = deliveries.latest_rating_per_title(_lines(spark, folder))
    return deliveries.merge_ratings(read_table(spark, folder, "title_ratings"), delivered)


def ratings_day_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per title and delivered day, the change since its previous delivered day."""
    from marquee.plans import deliveries

    return deliveries.ratings_day_changes(_lines(spark, folder))


def top_titles_per_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """The top-20 movies recomputed for every delivered business day."""
    from marquee.plans import deliveries

    return deliveries.top_titles_per_load_day(_lines(spark, folder), read_table(spark, folder, "title_basics"))


def title_changes_from_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered titles classified as new, changed or unchanged against the extract."""
    from marquee.plans import deliveries

    return deliveries.title_changes_from_deliveries(_lines(spark, folder), read_table(spark, folder, "title_basics"))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery with its lateness and delivery number."""
    from marquee.plans import deliveries

    return deliveries.late_deliveries(_lines(spark, folder))


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of votes per title type."""
    from marquee.operators.sketches import vote_quantiles

    titles, ratings = _tables(spark, folder, "title_basics", "title_ratings")
    return vote_quantiles(titles, ratings)


def approx_distinct_people_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Credit rows and approximate distinct people per title type."""
    from marquee.operators.sketches import distinct_people_per_type

    credits, titles = _tables(spark, folder, "title_principals", "title_basics")
    return distinct_people_per_type(credits, titles)


def approx_heavy_credit_holders(spark: SparkSession, folder: str) -> DataFrame:
    """People holding at least one percent of all credit rows."""
    from marquee.operators.sketches import heavy_hitters

    (credits,) = _tables(spark, folder, "title_principals")
    return heavy_hitters(credits, "nconst")


def co_credit_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the co-credit graph, named by their smallest person id."""
    from marquee.operators.graph import connected_components

    (credits,) = _tables(spark, folder, "title_principals")
    return connected_components(credits)


def collaboration_distance(spark: SparkSession, folder: str, source: str = "nm0000001") -> DataFrame:
    """Shared-title hops from one person to everyone reachable."""
    from marquee.operators.graph import collaboration_distance as distance

    (credits,) = _tables(spark, folder, "title_principals")
    return distance(credits, source)


def people_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Influence score of every credited person over the co-credit graph, with the name if known."""
    from pyspark.sql import functions as F

    from marquee.operators.graph import people_rank as rank

    credits, people = _tables(spark, folder, "title_principals", "name_basics")
    ranked = rank(credits)
    return ranked.join(people.select("nconst", "primaryName"), "nconst", "left").select(
        "nconst", "primaryName", F.col("rank").alias("people_rank")
    )


def daily_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per business day, on-time deliveries and data lines, and deliveries dropped as late."""
    from marquee.plans import deliveries

    return deliveries.daily_line_counts(_lines(spark, folder))


def predict_title_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted average rating of every title from its type, genres, runtime, year and credits."""
    from marquee.operators.learn import predict_title_rating as predict

    titles, ratings, credits = _tables(spark, folder, "title_basics", "title_ratings", "title_principals")
    return predict(titles, ratings, credits)


def classify_title_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genres assigned to titles whose genres are missing."""
    from marquee.operators.learn import classify_title_genres as classify

    titles, credits, aliases = _tables(spark, folder, "title_basics", "title_principals", "title_akas")
    assigned, _ = classify(titles, credits, aliases)
    return assigned


def top_titles_with_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The top titles over the extract ratings merged with the newest delivered ratings."""
    from marquee.plans import deliveries

    titles, ratings = _tables(spark, folder, "title_basics", "title_ratings")
    return deliveries.top_titles_with_deliveries(_lines(spark, folder), titles, ratings)


def missing_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Business days without a delivered file, per file kind and its cadence."""
    from marquee.plans import deliveries

    return deliveries.missing_delivery_days(_lines(spark, folder))


def read_well_formed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered ratings rows without the malformed ones."""
    from marquee.plans import deliveries

    return deliveries.read_well_formed_ratings(_lines(spark, folder))


def reregistered_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered titles that look new, and catalogue titles of the same name."""
    from marquee.plans import deliveries

    return deliveries.reregistered_titles(_lines(spark, folder), *_tables(spark, folder, "title_basics", "title_akas"))


def people_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One career profile per person."""
    from marquee.operators.profiles import career_summaries

    return career_summaries(*_tables(spark, folder, "name_basics", "title_principals", "title_basics", "title_ratings"))


def recurring_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of people credited together on two or more titles."""
    from marquee.operators import profiles

    return profiles.recurring_collaborators(*_tables(spark, folder, "title_principals"))


def people_rating_levels(spark: SparkSession, folder: str) -> DataFrame:
    """How high the films of each person are rated, other influences taken off."""
    from marquee.operators.effects import rating_levels

    return rating_levels(*_tables(spark, folder, "films", "film_ratings", "film_credits"))


def catalog_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One nested document per title, exported as JSON lines to a new work folder and read back."""
    from marquee.plans.search_documents import export_documents, search_documents

    documents = search_documents(*_tables(spark, folder, "title_basics", "title_ratings", "title_akas", "title_principals", "name_basics"))
    return export_documents(spark, documents, work_folder(spark, "documents"))


def title_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every title's details, stored in a new database."""
    from marquee.plans.catalogue import store_title_versions

    table = f"{fresh_database(spark, 'history')}.title_versions"
    return store_title_versions(spark, _lines(spark, folder), *_tables(spark, folder, "title_basics"), table)


def restated_daily_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """How late and repeated ratings files changed the daily rankings, stored in a new database."""
    from marquee.plans.rankings import restate_rankings

    db = fresh_database(spark, "rankings")
    return restate_rankings(spark, _lines(spark, folder), *_tables(spark, folder, "title_basics"), f"{db}.rankings", f"{db}.ranking_changes")
