"""Secrets in texts: strings that look random, less those that a random forest knows to be harmless.

A pattern finds long strings with a digit, and any string of six characters or more that is assigned
to a credential word or follows ``Bearer``. Checksums, identifiers and card numbers look alike, so a
forest trained on labelled findings decides from the string's length and character changes, from how
much of it dictionary words cover, and from the path and the words around it. All steps are DataFrame
expressions or Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 16
_SIGNS = "A-Za-z0-9_+/-"
_RANDOM = rf"(?<![{_SIGNS}])(?=[A-Za-z_+/-]*+[0-9])[{_SIGNS}]{{{LEAST_LENGTH},}}+(?:={{1,2}}(?![{_SIGNS}=]))?+"
#: The first look behind is cheap and seldom true.
_ASSIGNED = (
    r"""(?<=[=:]["' ]{0,2})(?<=(?i:token|secret|passw|pwd|key|auth|credential)[\w.-]{0,12}["']?\s{0,3}[=:]{1,2}["' ]{0,2})"""
    r"""(?!(?i:bearer|basic)\s)[^\s"'<>,;=:][^\s"'<>,;]{5,}+"""
)
_BEARER = r"(?<=\s)(?<=(?i:bearer|authorization: basic)\s)[A-Za-z0-9._~+/-]{6,}+=*+"
CANDIDATE = f"{_ASSIGNED}|{_BEARER}|{_RANDOM}"
CONTEXT = 48
#: At most this many labelled findings train the forest, those with the smallest hash.
LABELLED_FINDINGS = 20_000
#: A word belongs to the dictionary if at least so many documents hold it.
WORD_DOCUMENTS = 5

FEATURES = {
    "length": "double(length(value))",
    "changes": r"double(regexp_count(value, '(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])')) / length(value)",
    "digits": "double(regexp_count(value, '[0-9]')) / length(value)",
    "variety": "double(size(array_distinct(split(value, '')))) / length(value)",
    "hexadecimal": "double(value RLIKE '^([0-9a-f]+|[0-9A-F]+)$')",
    "in_words": "coalesce(covered, 0D) / length(value)",
    "assigned": r"""double(before RLIKE '[=:]\\s*["\']?$')""",
    "quoted": r"""double(before RLIKE '["\']$' AND after RLIKE '^["\']')""",
    "secret_word": r"double(before RLIKE '(?i)(token|secret|passw|key|auth|credential|bearer)\\w{0,12}\\W{0,5}$')",
    "checksum_word": r"double(before RLIKE '(?i)(sha|md5|commit|checksum|digest|uuid|revision)\\w{0,12}\\W{0,5}$')",
    "sample_path": "double(coalesce(path, '') RLIKE '(?i)(test|example|sample|doc|lock)')",
}


def secret_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every string that may be a secret: key, ``path``, ``start``, ``value``, ``before`` and ``after``.

    ``start`` counts characters from 0. Null texts have none.
    """
    found = docs.select(F.col(key).alias("key"), F.col(path).cast("string").alias("path"), F.col(text).alias("text")).where(F.col("text").rlike(CANDIDATE))
    values = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    between = F.transform(F.split("text", CANDIDATE, -1), lambda t: F.struct(F.length(t).alias("n"), F.right(t, F.lit(CONTEXT)).alias("end"), F.left(t, F.lit(CONTEXT)).alias("begin")))
    cut = found.select("key", "path", values.alias("values"), between.alias("between"))
    each = cut.select("key", "path", "values", "between", F.posexplode("values").alias("i", "value"))
    skipped = "aggregate(slice(between, 1, i + 1), 0L, (s, x) -> s + x.n) + aggregate(slice(values, 1, i), 0L, (s, x) -> s + length(x))"
    before = f"right(concat(if(i > 0, values[i - 1], ''), between[i].end), {CONTEXT})"  # a long name may be a candidate itself
    return each.select("key", "path", F.expr(skipped).alias("start"), "value", F.expr(before).alias("before"), F.expr("between[i + 1].begin").alias("after"))


def common_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Lower-case words of three letters and more that at least ``WORD_DOCUMENTS`` documents hold."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))).alias("word"))
    return words.where(F.length("word") >= 3).groupBy("word").count().where(F.col("count") >= WORD_DOCUMENTS).select("word")


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES``. Equal values are looked up in the dictionary once."""
    parts = findings.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"([a-z]{3,})"), F.lit(0))).alias("word"))
    covered = parts.join(dictionary.select("word").distinct(), "word").groupBy("value").agg(F.sum(F.length("word")).cast("double").alias("covered"))
    return findings.join(covered, "value", "left").withColumns({name: F.expr(rule) for name, rule in FEATURES.items()}).drop("covered")


def learn_secrets(labelled: DataFrame, dictionary: DataFrame) -> PipelineModel | None:
    """Train the forest on findings with a 0/1 column ``secret``; None if they are all of one kind.

    At most ``LABELLED_FINDINGS`` rows are used. Rows without a value or label teach nothing.
    """
    rows = labelled.where("value IS NOT NULL AND secret IS NOT NULL")
    sample = rows.orderBy(F.xxhash64("value", "before", "after"), "value").limit(LABELLED_FINDINGS)
    prepared = _with_features(sample, dictionary).withColumn("label", F.col("secret").cast("double")).cache()
    if prepared.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=11, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"), forest]).fit(prepared)


def find_secrets(candidates: DataFrame, dictionary: DataFrame, model: PipelineModel | None, least: float = 0.5) -> DataFrame:
    """Candidates that the forest takes for secrets: ``key``, ``path``, ``start``, ``length``, ``hint``, ``probability``.

    ``hint`` shows the first four characters only. Without a model every candidate is returned, with
    a null probability.
    """
    shown = ["key", "path", "start", F.length("value").alias("length"), F.concat(F.left("value", F.lit(4)), F.lit("...")).alias("hint")]
    if model is None:
        return candidates.select(*shown, F.lit(None).cast("double").alias("probability"))
    judged = model.transform(_with_features(candidates, dictionary))
    return judged.select(*shown, vector_to_array("probability")[1].alias("probability")).where(F.col("probability") >= least)
