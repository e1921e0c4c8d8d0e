"""Fixed schemas of the catalogue extracts.

Extracts are bound by position, never inferred. Years stay text, the rating is a
wide decimal so that no fractional digit is lost, and the runtime is an int so
that runtimes above 32,767 minutes survive.
"""

from pyspark.sql import types as T

TITLE_BASICS = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("titleType", T.StringType()),
    T.StructField("primaryTitle", T.StringType()),
    T.StructField("originalTitle", T.StringType()),
    T.StructField("isAdult", T.ShortType()),
    T.StructField("startYear", T.StringType()),
    T.StructField("endYear", T.StringType()),
    T.StructField("runtimeMinutes", T.IntegerType()),
    T.StructField("genres", T.StringType()),
])

TITLE_RATINGS = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("averageRating", T.DecimalType(38, 18)),
    T.StructField("numVotes", T.IntegerType()),
])

TITLE_PRINCIPALS = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("ordering", T.IntegerType()),
    T.StructField("nconst", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("characters", T.StringType()),
])

NAME_BASICS = T.StructType([
    T.StructField("nconst", T.StringType()),
    T.StructField("primaryName", T.StringType()),
    T.StructField("birthYear", T.StringType()),
    T.StructField("deathYear", T.StringType()),
    T.StructField("primaryProfession", T.StringType()),
    T.StructField("knownForTitles", T.StringType()),
])

TITLE_AKAS = T.StructType([
    T.StructField("titleId", T.StringType()),
    T.StructField("ordering", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("types", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("isOriginalTitle", T.ShortType()),
])

KEY_VALUE = T.StructType([
    T.StructField("Field", T.StringType()),
    T.StructField("FieldValue", T.StringType()),
])

# Extract name -> schema, in the order the nightly run loads them.
EXTRACTS = {
    "titles": TITLE_BASICS,
    "ratings": TITLE_RATINGS,
    "credits": TITLE_PRINCIPALS,
    "aliases": TITLE_AKAS,
    "people": NAME_BASICS,
}

# Partition columns of every dated table, outermost first.
INGEST_COLUMNS = ("IngestYear", "IngestMonth", "IngestDay")
