"""Finding credentials in text, with a random forest that removes false findings.

Every long string with a digit is a candidate. The forest judges its length, how its characters
change kind, how much of it is made of words the corpus uses, the path it was found under and the
words around it. It is trained from findings that people have labelled. All of it is DataFrame
operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import cut, if_small, unit_hash

#: The forest is fitted on at most this many labelled findings, drawn evenly.
FIT_ROWS = 50_000
#: A word belongs to the dictionary once this many documents use it.
MIN_DOCUMENTS = 5
SECRET_WORDS = "api|apikey|auth|aws|bearer|credential|key|passwd|password|private|pwd|secret|token"
HARMLESS_WORDS = "build|card|checksum|commit|digest|id|image|isbn|md5|order|phone|ref|revision|sha|sha1|sha256|uuid|version"
TEST_PATHS = "demo|doc|docs|example|examples|fixture|fixtures|lock|mock|sample|spec|test|tests|vendor"

#: A whole run of such characters with a digit; equals signs belong to it as padding, not before a value.
_CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+(?:=++(?![\"']?[A-Za-z0-9+/_-]))?+"
_CHANGES = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
FEATURES = [
    "length", "changes", "variety", "digits", "capitals", "hexadecimal", "covered", "near_secret", "near_harmless", "test_path", "assigned",
]


def find_candidates(docs: DataFrame, keys: list[str], text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Strings of at least 12 characters with a digit: the `keys` of their document, `at` (the word's
    place in the text), `part` (the string's place among those in the word), `candidate`, and the
    `before`, `after` and `path` around it. Words are what blanks separate, so compact JSON or a URL
    can hold several strings in one. A NULL text has none."""
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    words = docs.select(*keys, path.alias("path"), F.split(F.coalesce(text_col, F.lit("")), r"\s+").alias("words"))
    likely = lambda w: (F.length(w) >= 12) & w.rlike(_CANDIDATE)
    places = F.filter(F.transform("words", lambda w, i: F.when(likely(w), i)), lambda i: i.isNotNull())
    found = words.select("*", F.explode(places).alias("at"))
    word = lambda shift: F.coalesce(F.get("words", F.col("at") + shift), F.lit(""))
    found = found.select(*keys, "path", "at", word(0).alias("word"), F.concat_ws(" ", word(-2), word(-1)).alias("left"), word(1).alias("after"))
    # What lies between the strings of a word is paired with them, so long words are not copied for each.
    strings, between = F.regexp_extract_all("word", F.lit(_CANDIDATE), F.lit(0)), F.split("word", _CANDIDATE)
    earlier = F.concat(F.array("left"), strings)
    found = found.select(*keys, "path", "at", "after", F.posexplode(F.arrays_zip(strings.alias("candidate"), between.alias("gap"), earlier.alias("earlier"))).alias("part", "of"))
    before = F.concat(F.col("of.earlier"), F.when(F.col("part") == 0, " ").otherwise(""), F.col("of.gap"))
    return found.select(*keys, "path", "at", "part", F.col("of.candidate").alias("candidate"), before.alias("before"), "after").filter("candidate IS NOT NULL")


def _parts(candidate: Column) -> Column:
    """The runs of three or more letters, in lower case."""
    return F.regexp_extract_all(F.lower(candidate), F.lit("[a-z]{3,}"), F.lit(0))


def dictionary(candidates: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The letter runs of the candidates that at least `MIN_DOCUMENTS` documents use as words."""
    asked = cut(candidates.select(F.explode(_parts(F.col("candidate"))).alias("part")).distinct())
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text_col), "[^a-z]+"))).alias("part"))
    return words.join(if_small(asked), "part").groupBy("part").agg(F.count("*").alias("documents")).filter(F.col("documents") >= MIN_DOCUMENTS)


def with_features(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """The candidates with the columns of `FEATURES`; `words` is a `dictionary`."""
    of = F.col("candidate")
    length = F.length(of)
    share = lambda pattern: F.regexp_count(of, F.lit(pattern)) / length
    near = lambda names: (F.concat_ws(" ", "before", "after").rlike(rf"(?i)(?:^|[^a-z])(?:{names})(?:$|[^a-z])")).cast("double")
    parts = candidates.select("candidate").distinct().select("candidate", F.explode(_parts(of)).alias("part"))
    covered = parts.join(if_small(words.select("part")), "part").groupBy("candidate").agg(F.sum(F.length("part")).alias("__covered"))
    return candidates.join(covered, "candidate", "left").withColumns(
        {
            "length": length.cast("double"),
            "changes": share(_CHANGES),
            "variety": F.size(F.array_distinct(F.split(of, ""))) / length,
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "hexadecimal": share("[0-9a-f]"),
            "covered": F.coalesce("__covered", F.lit(0)) / length,
            "near_secret": near(SECRET_WORDS),
            "near_harmless": near(HARMLESS_WORDS),
            "test_path": F.col("path").rlike(rf"(?i)(?:^|[^a-z])(?:{TEST_PATHS})(?:$|[^a-z])").cast("double"),
            "assigned": F.col("before").rlike("[=:][^A-Za-z0-9]*$").cast("double"),
        }
    ).drop("__covered")


def scan_for_secrets(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """All candidates in `docs` with the `probability` that they are secrets and the verdict `is_secret`.

    `labelled` has findings with the `text` around them, their `path`, and `is_secret`; rows with NULL
    there are ignored. With one kind of label only, every candidate gets that label. Repeated rows and
    ids are scanned row by row.
    """
    known = labelled.filter("is_secret IS NOT NULL").select("text", "path", F.col("is_secret").cast("double").alias("label"))
    drawn = cut(known.orderBy(unit_hash("text", "path"), "text", "path", "label").limit(fit_rows))
    examples = find_candidates(drawn, ["label"], path_col="path")
    candidates = cut(find_candidates(docs, [id_col], text_col, path_col))
    words = cut(dictionary(candidates.select("candidate").unionByName(examples.select("candidate")), docs, text_col))
    columns = [id_col, "at", "part", "candidate"]
    featured = with_features(candidates, words)
    kinds = [r.label for r in examples.select("label").distinct().collect()]
    if len(kinds) < 2:
        alone = F.lit(kinds[0] if kinds else 1.0)
        return featured.select(*columns, alone.alias("probability"), (alone > 0.5).alias("is_secret"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=5).fit(vectors.transform(with_features(examples, words)))
    judged = forest.transform(vectors.transform(featured)).withColumn("probability", vector_to_array("probability")[1])
    return judged.select(*columns, "probability", (F.col("probability") > 0.5).alias("is_secret"))
