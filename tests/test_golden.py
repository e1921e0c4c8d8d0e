"""Hand-computed answers on a tiny made-up catalogue read from real TSV files."""

from __future__ import annotations

import pytest

from marquee.plans import report
from marquee.operators.ranking import RATING_WEIGHTED
from marquee.sources.tsv import read_extract

# Made-up catalogue rows; fields separated by tabs, \N marks NULL.
EXTRACTS = {
    "titles": """tconst	titleType	primaryTitle	originalTitle	isAdult	startYear	endYear	runtimeMinutes	genres
tt01	movie	Alpha	Alpha	0	1994	\\N	142	Drama
tt02	movie	Beta	Bêta	0	2001	\\N	\\N	Comedy,Drama
tt03	movie	Gamma	Gamma	0	2010	\\N	95	\\N
tt04	movie	Delta	Delta	1	2015	\\N	40000	Documentary
tt05	tvMovie	Epsilon	Epsilon	0	2005	\\N	80	Drama
tt06	movie	Zeta	Zeta	0	2020	\\N	100	Action
tt07	movie	Eta	Eta	0	\\N	\\N	70	Horror
""",
    "ratings": """tconst	averageRating	numVotes
tt01	8.0	800
tt02	2.0	400
tt03	5.0	500
tt04	10.0	200
tt05	9.0	9000
tt07	0.0	100
tt99	7.0	700
""",
    "credits": """tconst	ordering	nconst	category	job	characters
tt01	1	nm01	actor	\\N	["Lead"]
tt01	2	nm02	director	\\N	\\N
tt02	1	nm01	actor	\\N	["Self"]
tt02	2	nm01	writer	screenplay	\\N
tt02	3	nm99	actor	\\N	\\N
tt05	1	nm03	actor	\\N	\\N
""",
    "people": """nconst	primaryName	birthYear	deathYear	primaryProfession	knownForTitles
nm01	Person One	1950	\\N	actor,writer	tt01,tt02
nm02	Person Two	1931	2009	director	tt01
nm03	Person Three	\\N	\\N	actor	tt05
""",
    "aliases": """titleId	ordering	title	region	language	types	attributes	isOriginalTitle
tt01	1	Alpha	\\N	\\N	original	\\N	1
tt01	10	アルファ	JP	ja	\\N	\\N	0
tt01	2	Alfa	ES	\\N	\\N	literal title	0
tt02	1	"Beta	US	\\N	\\N	\\N	\\N
tt05	1	Epsilon	GB	\\N	\\N	\\N	0
""",
}


@pytest.fixture(scope="module")
def frames(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    out = {}
    for extract, text in EXTRACTS.items():
        path = folder / f"{extract}.tsv"
        path.write_text(text, encoding="utf-8")
        out[extract] = read_extract(spark, str(path), extract)
    return out


def test_top_titles_ranks_ties_and_zero_rating(frames):
    top = sorted(report.top_titles(frames["titles"], frames["ratings"], k=5).collect(), key=lambda r: r.scoreRank)
    assert [r.tconst for r in top] == ["tt02", "tt01", "tt03", "tt04", "tt07"]
    assert [r.scoreRank for r in top] == [1, 2, 3, 4, 5]
    assert all(r.averageNumberOfVotes == 400.0 for r in top)
    assert [r.score for r in top[:4]] == pytest.approx([80000.0, 40000.0, 40000.0, 8000.0])
    assert top[4].score is None
    assert top[3].runtimeMinutes == 40000


def test_cut_at_k_breaks_ties_by_id(frames):
    top = sorted(report.top_titles(frames["titles"], frames["ratings"], k=2).collect(), key=lambda r: r.scoreRank)
    assert [r.tconst for r in top] == ["tt02", "tt01"]


def test_variant_score_rewards_high_ratings(frames):
    top = sorted(report.top_titles(frames["titles"], frames["ratings"], k=5, rule=RATING_WEIGHTED).collect(),
                 key=lambda r: r.scoreRank)
    assert [(r.tconst, r.score) for r in top] == [
        ("tt01", pytest.approx(16.0)), ("tt03", pytest.approx(6.25)), ("tt04", pytest.approx(5.0)),
        ("tt02", pytest.approx(2.0)), ("tt07", pytest.approx(0.0))]


def test_credits_and_aliases_of_top_titles(frames):
    top = report.top_titles(frames["titles"], frames["ratings"], k=5)
    credits = report.top_title_credits(top, frames["credits"], frames["people"])
    assert sorted((r.scoreRank, r.ordering, r.primaryName) for r in credits.collect()) == [
        (1, 1, "Person One"), (1, 2, "Person One"), (2, 1, "Person One"), (2, 2, "Person Two")]
    aliases = report.preview_aliases(report.top_title_aliases(top, frames["aliases"])).collect()
    assert [(r.scoreRank, r.AKAordering, r.AKATitle) for r in aliases] == [
        (1, 1, '"Beta'), (2, 1, "Alpha"), (2, 2, "Alfa"), (2, 10, "アルファ")]


def test_reader_edge_cases(spark, tmp_path):
    # Made-up lines exercising the extract reader: null marker, quotes, ragged rows, overflow.
    text = ("tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
            "k1\tplain\tA\tA\t0\t1\t\\N\t10\tx\n"
            "k2\t\\N\tB\tB\t\\N\t\\N\t\\N\t\\N\t\\N\n"
            'k3\t"Open quote\tC\tC\t0\t1\t\\N\t30\tx\n'
            'k4\t"Whole"\tD\tD\t0\t1\t\\N\t40\tx\n'
            "k5\tshort\n"
            "k6\tlong\tE\tE\t0\t1\t\\N\t60\tx\textra\n"
            "k7\tbig\tF\tF\t0\t1\t\\N\t51420\tx\n"
            "k8\t\tG\tG\t0\t1\t\\N\t80\tx\n"
            "\n"
            "k9\tbad\tH\tH\t0\t1\t\\N\tabc\tx\n")
    path = tmp_path / "titles.tsv"
    path.write_text(text, encoding="utf-8")
    rows = {r.tconst: (r.titleType, r.runtimeMinutes) for r in read_extract(spark, str(path), "titles").collect()}
    assert rows == {
        "k1": ("plain", 10), "k2": (None, None), "k3": ('"Open quote', 30), "k4": ('"Whole"', 40),
        "k5": ("short", None), "k6": ("long", 60), "k7": ("big", 51420), "k8": (None, 80), "k9": ("bad", None),
    }


def test_well_formed_reader_drops_malformed_rows(spark, tmp_path):
    # Made-up lines: a short row, a long row and a bad number are malformed.
    from pyspark.sql import types as T

    from marquee.sources.tsv import read_tsv_well_formed

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.StringType()),
                           T.StructField("n", T.IntegerType())])
    text = ("k\tt\tn\n"
            "k1\tplain\t10\n"
            "k2\t\\N\t\\N\n"
            "k3\t\"Open quote\t30\n"
            "k5\tshort\n"
            "k6\tlong\t60\textra\n"
            "k7\tbig\t51420\n"
            "k8\t\t80\n"
            "\n"
            "k9\t[\"A\",\"B\"]\tabc\n")
    path = tmp_path / "lines.tsv"
    path.write_text(text, encoding="utf-8")
    kept = read_tsv_well_formed(spark, str(path), schema)
    assert sorted(r.k for r in kept.collect()) == ["k1", "k2", "k3", "k7", "k8"]
    assert kept.count() == 5
    assert kept.columns == ["k", "t", "n"]


def test_pre_partitioned_join_gives_the_same_top_titles(frames):
    plain = report.top_titles(frames["titles"], frames["ratings"], k=5)
    partitioned = report.top_titles(frames["titles"], frames["ratings"], k=5, join_partitions=4)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, partitioned.collect()), key=repr)


def test_nested_folders_are_read_at_every_level(spark, tmp_path):
    from marquee.sources.tsv import read_nested

    # Made-up ratings files in a dated landing tree.
    for day, rows in (("2024/01/01", "tt1\t5.0\t1\n"), ("2024/01/02", "tt2\t6.0\t2\ntt3\t7.0\t3\n")):
        folder = tmp_path / day
        folder.mkdir(parents=True)
        (folder / "title.ratings.tsv").write_text("tconst\taverageRating\tnumVotes\n" + rows, encoding="utf-8")
    got = sorted((r.tconst, r.numVotes) for r in read_nested(spark, str(tmp_path), "ratings").collect())
    assert got == [("tt1", 1), ("tt2", 2), ("tt3", 3)]
