"""Finds secrets in texts and removes false positives with a random forest.

Every long token is a candidate. The forest judges it by its length, its changes between
kinds of characters, how much of it consists of common words, where the text comes from and
which words stand beside it. It learns from labelled findings; tokens in a provider's fixed
format, and plain long words, label themselves.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.llm.common import let, scratch_table, words_of

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
#: Words that name a secret when they stand before it.
NAMING = r"(?i)(?:^|[^a-z])(?:api_?key|key|token|secret|password|passwd|pwd|auth|bearer|credential)s?(?:$|[^a-z])"
#: Formats that only credentials have.
PROVIDER_FORMATS = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})$"
FEATURES = ["length", "changes", "digits", "capitals", "variety", "common", "path", "slashes", "named", "assigned", "quoted"]
DICTIONARY_WORDS = 200
SAMPLE_PER_LABEL = 10_000


def common_words(documents: DataFrame, limit: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three to six letters in all documents."""
    words = documents.select(F.explode(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"(?<![\p{L}\p{N}])[a-z]{3,6}(?![\p{L}\p{N}])"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(limit).collect()]


def candidates(documents: DataFrame, path: str, dictionary: list[str]) -> DataFrame:
    """Every long token with its place and what the forest looks at. NULL texts have none."""

    def find(w):
        def around(i):
            return F.struct(
                i.alias("at"), w[i].alias("word"),
                F.concat_ws(" ", F.when(i > 1, w[F.greatest(i - 2, F.lit(0))]), F.when(i > 0, w[F.greatest(i - 1, F.lit(0))])).alias("before"),
            )

        places = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: (F.length(w[i]) >= 16) & w[i].rlike(CANDIDATE))
        return F.when(F.size(w) > 0, F.transform(places, around))

    def tokens(s):
        """Each token of a word with the text that leads to it from the token before."""
        return F.transform(s["hits"], lambda hit, i: F.struct(
            hit.alias("token"), F.concat(F.when(i > 0, F.get(s["hits"], i - 1)).otherwise(""), s["gaps"][i]).alias("lead"), (i == 0).alias("first"),
        ))

    found = documents.select("doc_id", F.col(path).alias("_path"), F.explode(let(words_of(F.col("text")), find)).alias("c"))
    parts = F.struct(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)).alias("hits"), F.split("word", CANDIDATE, -1).alias("gaps"))
    rows = found.select("doc_id", "_path", "c.*").select("doc_id", "_path", "at", "before", F.explode(let(parts, tokens)).alias("t")).select("*", "t.*").drop("t")
    size, token = F.length("token"), F.col("token")
    # Of several fields in one word, only the token's own names it.
    field = F.regexp_extract("lead", r"[^,;&?{}]*$", 0)
    context = F.concat_ws(" ", F.when(F.col("first") & (field == F.col("lead")), F.col("before")), field)
    share = lambda pattern: F.regexp_count(token, F.lit(pattern)) / size
    covered = F.length(F.regexp_replace(F.lower(token), "|".join(sorted(dictionary, key=lambda x: (-len(x), x))) or "(?!)", ""))
    return rows.withColumns({
        "length": size.cast("double"),
        "changes": share(r"(?<=[a-zA-Z])(?=[0-9])|(?<=[0-9])(?=[a-zA-Z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(token, ""))) / size,
        "common": 1 - covered / size,
        "path": F.pmod(F.xxhash64("_path"), F.lit(16)).cast("double"),
        "slashes": share("/"),
        "named": context.rlike(NAMING).cast("double"),
        "assigned": context.rlike(r"[=:]\W*$").cast("double"),
        "quoted": F.col("lead").rlike(r"[\"'`]$").cast("double"),
    }).drop("lead", "first", "before", "_path")


def self_labelled(found: DataFrame) -> DataFrame:
    """Findings whose form settles what they are: ``label`` 1 for credentials, 0 for words."""
    known = F.col("token").rlike(PROVIDER_FORMATS) | ((F.col("named") == 1) & (F.col("assigned") == 1) & (F.col("digits") > 0.1))
    word = F.col("token").rlike(r"^[A-Z]?[a-z_-]+$|^[A-Z]+$") & (F.col("named") == 0)
    return found.withColumn("label", F.when(known, 1.0).when(word, 0.0)).where("label IS NOT NULL")


def train(labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> PipelineModel:
    """Fits the forest on at most ``per_label`` findings of each label, chosen by hash."""
    order = F.xxhash64("token", "doc_id", "at")
    picks = [labelled.where(F.col("label") == y).orderBy(order).limit(per_label) for y in (0.0, 1.0)]
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20, maxDepth=6, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(picks[0].union(picks[1]))


def scan_secrets(documents: DataFrame, path: str = "source", labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate (``doc_id``, word position ``at``) with ``score`` and ``is_secret``. A word
    without white space, such as a URL or minified JSON, may hold several.

    The secret itself is not returned, only its digest. ``labelled`` may bring findings with
    a ``label`` of their own. Where the findings hold one label only, nothing can be learnt
    and the labels stand as scores; without any finding the result is empty.
    """
    found = scratch_table(candidates(documents, path, common_words(documents)), "secret-candidates")
    known = self_labelled(found) if labelled is None else labelled
    digest = F.sha2("token", 256).alias("token_sha256")
    if known.select("label").distinct().count() < 2:
        score = F.when(F.col("token").rlike(PROVIDER_FORMATS), 1.0).otherwise(0.0)
        return found.select("doc_id", "at", digest, F.col("length").cast("int").alias("length"), score.alias("score"), (score >= 0.5).alias("is_secret"))
    judged = train(known).transform(found).withColumn("score", vector_to_array("probability")[1])
    return judged.select("doc_id", "at", digest, F.col("length").cast("int").alias("length"), "score", (F.col("score") >= 0.5).alias("is_secret"))
