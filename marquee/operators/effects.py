"""How far each person's films are rated above or below what type, genres and other crew explain.

A film's rating is the mean of all ratings, plus an effect of its type, plus the mean
effects of its genres and of its people. The effects minimise the squared errors plus their
own squares. That linear system is solved by conjugate gradients: in a step every person
sends a number to their films and gets one back from each, so no matrix is built and nothing
grows on the driver. Films of the same type and genres have the same profile, and are summed
by profile before types and genres are told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.distribution import materialize

#: No effect is further than this from its exact value.
TOLERANCE = 0.001
#: About how many films of a person one row lists.
LISTED_FILMS = 100_000
#: An effect is that of a person (trait '') or of a trait, which is a type or genre (personId 0).
EFFECT = ["trait", "personId"]


def _traits(profiles: DataFrame) -> DataFrame:
    """(profile, trait, weight): the type and the genres of each profile; its genres weigh 1 together."""
    genres = F.array_distinct(F.split("genres", ","))
    types = profiles.select("profile", F.concat(F.lit("type "), "titleType").alias("trait"), F.lit(1.0).alias("weight"))
    each = profiles.select("profile", F.explode(genres).alias("genre"), (1 / F.size(genres)).alias("weight"))
    return types.filter("trait IS NOT NULL").union(each.select("profile", F.concat(F.lit("genre "), "genre"), "weight"))


def _filmographies(crews: DataFrame) -> DataFrame:
    """(personId, films): the films of each person, in several rows if they are very many."""
    links = crews.select("filmId", F.explode("people").alias("personId"))
    sizes = links.groupBy("personId").agg(F.ceil(F.count(F.lit(1)) / LISTED_FILMS).alias("rows"))
    row = F.pmod(F.xxhash64("filmId"), F.col("rows")).alias("row")
    return links.join(sizes, "personId").groupBy("personId", row).agg(F.collect_list("filmId").alias("films")).drop("row")


def _pulls(films: DataFrame, traits: DataFrame) -> DataFrame:
    """(trait, personId, pull, squares, films): each effect's weighted sum of its films' ``error``,
    the sum of its squared weights, and its number of films."""
    profiles = films.groupBy("profile").agg(F.sum("error").alias("error"), F.count(F.lit(1)).alias("films"))
    by_trait = traits.join(profiles, "profile").groupBy("trait", F.lit(0).cast("long").alias("personId")).agg(
        F.sum(F.col("weight") * F.col("error")).alias("pull"), F.sum(F.col("weight") ** 2 * F.col("films")).alias("squares"), F.sum("films").alias("films"))
    shares = films.select(F.explode("people").alias("personId"), (1 / F.size("people")).alias("weight"), (F.col("error") / F.size("people")).alias("share"))
    by_person = shares.groupBy("personId").agg(F.sum("share").alias("pull"), F.sum(F.col("weight") ** 2).alias("squares"), F.count(F.lit(1)).alias("films"))
    return by_trait.union(by_person.select(F.lit(""), F.col("personId").cast("long"), "pull", "squares", "films"))


def rating_levels(films: DataFrame, ratings: DataFrame, credits: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per person credited on a rated film: personId, films, rating_level.

    ``rating_level`` is the mean rating plus the person's effect. A genre or person counts
    once per film. Films without a rating are left out.
    """
    rated = films.join(ratings.filter("averageRating IS NOT NULL").select("filmId", F.col("averageRating").cast("double").alias("rating")), "filmId")
    rated = materialize(rated.select("filmId", "titleType", "genres", "rating"))
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0
    profiles = materialize(rated.select("titleType", "genres").distinct().withColumn("profile", F.monotonically_increasing_id()))
    same = rated["titleType"].eqNullSafe(profiles["titleType"]) & rated["genres"].eqNullSafe(profiles["genres"])
    people = credits.filter("personId IS NOT NULL").groupBy("filmId").agg(F.collect_set("personId").alias("people"))
    crews = materialize(rated.join(profiles, same).select("filmId", "profile", (F.col("rating") - mean).alias("error")).join(people, "filmId", "left"))
    traits, filmographies = materialize(_traits(profiles)), materialize(_filmographies(crews))
    # value: the effect so far; r: what the equations still lack; step: the direction of the next change.
    start = _pulls(crews, traits).select(*EFFECT, "films", F.col("pull").alias("r"), (1 + F.col("squares")).alias("scale"))
    state = materialize(start.withColumns({"value": F.lit(0.0), "step": F.col("r") / F.col("scale")}))
    left, size = state.agg(F.coalesce(F.sum(F.col("r") ** 2), F.lit(0.0)), F.sum(F.col("r") ** 2 / F.col("scale"))).first()
    while left > tolerance**2:  # the error of the effects is never larger than what the equations lack
        of_people = filmographies.join(state.filter("trait = ''").select("personId", "step"), "personId")
        of_people = of_people.select(F.explode("films").alias("filmId"), "step").groupBy("filmId").agg(F.sum("step").alias("of_people"))
        of_traits = traits.join(state.filter("trait <> ''").select("trait", "step"), "trait")
        of_traits = of_traits.groupBy("profile").agg(F.sum(F.col("weight") * F.col("step")).alias("of_traits"))
        fitted = F.coalesce("of_traits", F.lit(0.0)) + F.coalesce(F.col("of_people") / F.size("people"), F.lit(0.0))
        changed = crews.drop("error").join(of_people, "filmId", "left").join(of_traits, "profile", "left").select("profile", "people", fitted.alias("error"))
        pulled = _pulls(changed, traits).select(*EFFECT, F.col("pull").alias("pulled"))
        state = materialize(state.join(pulled, EFFECT).withColumn("pulled", F.col("pulled") + F.col("step")))
        length = size / state.agg(F.sum(F.col("step") * F.col("pulled"))).first()[0]
        state = state.withColumns({"value": F.col("value") + length * F.col("step"), "r": F.col("r") - length * F.col("pulled")})
        before = size
        left, size = state.agg(F.sum(F.col("r") ** 2), F.sum(F.col("r") ** 2 / F.col("scale"))).first()
        state = state.withColumn("step", F.col("r") / F.col("scale") + size / before * F.col("step")).drop("pulled")
    return state.filter("trait = ''").select("personId", "films", (mean + F.col("value")).alias("rating_level"))
