"""Secrets in texts: candidates by shape, false positives removed by a random forest.

Anything long that mixes digits into one unbroken word may be a key or a
password, but also an order number or a card number. So may any value that is
assigned to a name or follows a word such as password. A forest trained on
labelled findings tells them apart by their length, how their characters
follow one another, how much of them is made of ordinary words, where the text
comes from, and the words around them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

_LONG = r"(?=[A-Za-z+/_-]{0,64}[0-9])[A-Za-z0-9+/_-]{16,}"
_ASSIGNS = r"(?:=>|:=|={1,3}|:)"
_NAME = r"(?i:passw(?:or)?d|passphrase|passcode|pwd|secret|credential|token|key)s?"
#: Where a value begins: after an assignment, or after a word that announces a secret.
_FOLLOWS = (
    r"(?<=[\s=:>\"'`])(?:(?<=[\w\"'\])]\s{0,2}" + _ASSIGNS + r"\s{0,2}[\"'`]?)"
    r"|(?<=" + _NAME + r"[\"']?\s{1,2}(?:(?:is|was)\s{1,2})?[\"'`]?))(?![\s=:>\"'`]|//)")
#: What comes after it without a space: the next parameter of an address, or the next long word of a list.
_NEXT = r"[?&;,]\w{1,40}=|[,;|]" + _LONG
#: A quoted value ends at its quote, any other at closing marks too.
_QUOTED = "|".join(rf"(?<={quote})(?:(?!{_NEXT})[^\s{quote}]){{6,}}+" for quote in "\"'`")
_ENDS = r"[\"'`.,;:)\]}>]{1,8}(?:\s|\z)|[\"'`][,;:)\]}>]|" + _NEXT
CANDIDATE = rf"{_FOLLOWS}(?:{_QUOTED}|(?<![\"'`])(?:(?!{_ENDS})\S){{6,}}+)|(?<![A-Za-z0-9+/_-]){_LONG}"
#: Characters before and after a candidate in which its neighbours are looked for.
AROUND = 48
#: Words that make up the dictionary: the commonest next to candidates.
DICTIONARY = 300
#: Most labelled findings to learn from, drawn by a hash.
LABELLED = 50_000
TREES, DEPTH, HASHED = 24, 7, 128

NUMBERS = ("length", "runs", "letters", "capitals", "repeats", "hexadecimal", "covered")
WORDS = ("before", "after", "path")


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``doc_id, path, finding, before, after`` for everything that may be a secret, in every place.

    The text between the findings gives their neighbours. Null texts have none.
    """
    found = F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0))
    left = F.right(F.col("place.left"), F.lit(AROUND))
    right = F.left(F.col("place.right"), F.lit(AROUND))
    return (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
                    F.col(text_col).alias("text"), found.alias("found"))
        .where(F.size("found") > 0)
        .select("doc_id", "path", "found", F.split("text", CANDIDATE, -1).alias("between"))
        .select("doc_id", "path", F.explode(F.transform("found", lambda x, k: F.struct(
            x.alias("finding"), F.get("between", k).alias("left"), F.get("between", k + 1).alias("right")))).alias("place"))
        .select("doc_id", "path", "place.finding",
                F.lower(F.regexp_extract(left, r"(\p{L}+)[^\p{L}]*$", 1)).alias("before"),
                F.lower(F.regexp_extract(right, r"^[^\p{L}]*(\p{L}+)", 1)).alias("after")))


def _share(pattern: str) -> Column:
    """The part of a finding that matches."""
    return 1 - F.length(F.regexp_replace("finding", pattern, "")) / F.length("finding")


def _described(found: DataFrame) -> DataFrame:
    """The findings with the numbers that the forest reads."""
    common = (
        found.select(F.explode(F.array("before", "after")).alias("word")).where(F.length("word") >= 3)
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY).collect())
    # words are letters only, so they need no escaping; longer ones come first
    listed = "|".join(sorted((row["word"] for row in common), key=lambda w: (-len(w), w)))
    return found.withColumns({
        "length": F.length("finding").cast("double"),
        "runs": F.regexp_count("finding", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / F.length("finding"),
        "letters": _share("[A-Za-z]+"), "capitals": _share("[A-Z]+"), "repeats": _share(r"(.)\1+"), "hexadecimal": _share("[0-9a-f]+"),
        "covered": _share(f"(?i:{listed})") if listed else F.lit(0.0)})


def secret_findings(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    path_col: str = "source", keep: float = 0.5) -> DataFrame:
    """``doc_id, path, finding, before, after, score, secret`` for every candidate.

    ``labelled`` holds ``doc_id, finding, label`` (1: a secret); null labels are
    skipped. ``secret`` is false for what the forest takes for a false positive.
    With labels of one kind only, every candidate gets that label, without any,
    1. A string found twice in a text is two findings. Null paths are empty.
    """
    found = stored(_described(stored(candidates(docs, id_col, text_col, path_col), "candidates")), "described")
    labels = labelled.where("label is not null").groupBy("doc_id", "finding").agg(F.max("label").cast("double").alias("label"))
    examples = stored(found.join(labels, ["doc_id", "finding"]).orderBy(F.xxhash64("doc_id", "finding")).limit(LABELLED), "labelled")
    kinds = [row[0] for row in examples.select("label").distinct().collect()]
    if len(kinds) < 2:
        scored = found.withColumn("score", F.lit(float(kinds[0]) if kinds else 1.0))
    else:
        forest = Pipeline(stages=[
            FeatureHasher(inputCols=list(WORDS), outputCol="hashed", numFeatures=HASHED),
            VectorAssembler(inputCols=[*NUMBERS, "hashed"], outputCol="features"),
            RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=5),
        ]).fit(examples)
        scored = forest.transform(found).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("doc_id", "path", "finding", "before", "after", "score", (F.col("score") >= keep).alias("secret"))
