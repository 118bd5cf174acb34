"""Detect credentials in text: a broad regex extracts candidates and a random forest filters out false positives.

The forest is trained on labelled findings and compiled to CASE expressions, so scanning uses only SQL functions.
Features include the candidate's length, character class transition rate, dictionary word coverage, document path
and surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName, as_column
from sparehouse.llm.texts import text_or_empty, unwrap_rows
from sparehouse.sources.scratch import stage_to_parquet, new_staging_path, staging_scope

MAX_FINDINGS = 50_000
DICTIONARY_WORDS = 20_000
CUE_WORDS = 64
CONTEXT_CHARS = 48
THRESHOLD = 0.5

# Classifier inputs: the document path, and the candidate value with its context on either side.
FINDING_COLUMNS = ("path", "before", "value", "after")

# A candidate is an assigned value, or a long token containing a digit or a lowercase-to-uppercase transition.
_AFTER_SIGN = (
    r"""(?<=[=:]["'])|(?<=[=:] ["'])|(?<==)|(?<== )|(?<=: |:)(?=[^\s"']{0,64}\d)"""
)
_ASSIGNED = rf"""(?:{_AFTER_SIGN})(?!//)[^\s"'`,;&=]{{6,}}+=*+"""
_TOKEN = r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++(?:==?(?![\w\"'])|(?!=))"
CANDIDATE = f"(?<![A-Za-z0-9])(?:{_ASSIGNED}|{_TOKEN})"

_CHARACTER_RUN = r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
_NAME_PART = r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"


@dataclass(frozen=True)
class SecretClassifier:
    """A fitted classifier: a word dictionary, cue word weights per context, and decision trees compiled to SQL."""

    dictionary: tuple[str, ...]
    cues: Mapping[str, Mapping[str, float]]
    trees: tuple[str, ...]

    def judge(self, findings: DataFrame) -> DataFrame:
        """Classify findings, setting ``probability`` and ``is_secret``. Any of the ``FINDING_COLUMNS`` may be null."""
        features = _feature_columns(self.dictionary, self.cues)
        features_df = findings.select(F.struct("*").alias("row"), *features)
        vote_sum = F.expr(
            f"aggregate(array({', '.join(self.trees)}), 0D, (total, vote) -> total + vote)"
        )
        scored_df = features_df.select(
            "row", (vote_sum / len(self.trees)).alias("probability")
        )
        scored_row = F.col("row").withField("probability", F.col("probability"))
        return unwrap_rows(
            scored_df,
            scored_row.withField("is_secret", F.col("probability") >= THRESHOLD),
        )

    def scan(self, documents: DataFrame, path: ColumnOrName = "source") -> DataFrame:
        """Classify all candidates from ``find_candidates``. Filter on ``is_secret`` for the actionable findings."""
        return self.judge(find_candidates(documents, path))


def find_candidates(documents: DataFrame, path: ColumnOrName = "source") -> DataFrame:
    """Return one row per candidate secret, with ``doc_id``, ``start``, ``stop`` and the ``FINDING_COLUMNS``.

    Texts are scanned in full, and offsets are 0-based code points. Null and empty texts yield no candidates,
    duplicate rows yield duplicate candidates, and other columns are ignored. Only the candidates are shuffled.
    """
    values = F.regexp_extract_all("text", F.lit(CANDIDATE), 0)
    gaps = F.split("text", CANDIDATE)

    def build_findings(parts: Column) -> Column:
        def to_finding(value: Column, index: Column) -> Column:
            return F.struct(
                index.alias("index"),
                (F.length(parts.gaps[index]) + F.length(value)).alias("advance"),
                F.right(parts.gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                value.alias("value"),
                F.left(parts.gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(parts["values"], to_finding)

    # Bind the parts to a lambda argument so the text is split once rather than once per candidate.
    findings = F.transform(
        F.array(F.struct(values.alias("values"), gaps.alias("gaps"))), build_findings
    )[0]
    texts = documents.select("doc_id", as_column(path).alias("path"), "text").filter(
        F.col("text").rlike(CANDIDATE)
    )
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    candidates = stage_to_parquet(
        texts.select("row", "doc_id", "path", F.inline(findings))
    )
    stop = F.sum("advance").over(Window.partitionBy("row").orderBy("index"))
    start = (stop - F.length("value")).alias("start")
    return candidates.select(
        "doc_id", "path", start, stop.alias("stop"), "before", "value", "after"
    )


def corpus_dictionary(
    documents: DataFrame, size: int = DICTIONARY_WORDS
) -> tuple[str, ...]:
    """Return the top ``size`` words of 3 to 24 lowercase letters by document frequency."""
    words = F.array_distinct(
        F.regexp_extract_all("text", F.lit(r"(?<!\S)\p{Ll}{3,24}+(?![^\s.,;:!?])"), 0)
    )
    with staging_scope(documents.sparkSession):
        counts = stage_to_parquet(
            documents.select(F.explode(words).alias("word")).groupBy("word").count()
        )
        # Each task returns its own top-k, so first prune words that are too rare to reach the global top-k.
        log_count = F.floor(F.log2("count"))
        histogram = sorted(
            counts.groupBy(log_count).agg(F.count("*")).collect(), reverse=True
        )
        cutoffs = (
            bucket
            for (bucket, _), total in zip(
                histogram, accumulate(row[1] for row in histogram)
            )
            if total >= size
        )
        frequent_words = counts.filter(log_count >= next(cutoffs, 0))
        return tuple(
            word
            for word, _ in frequent_words.orderBy(F.desc("count"), "word")
            .limit(size)
            .collect()
        )


def fit_secret_classifier(
    findings: DataFrame,
    dictionary: Iterable[str],
    trees: int = 30,
    max_depth: int = 8,
    max_findings: int = MAX_FINDINGS,
    seed: int = 0,
) -> SecretClassifier:
    """Fit a random forest on up to ``max_findings`` distinct findings with non-null ``is_secret``, sampled by hash.

    If there are no labelled findings, the classifier flags every candidate as a secret.
    """
    spark = findings.sparkSession
    dictionary = tuple(dictionary)
    columns = [*FINDING_COLUMNS, "is_secret"]
    with staging_scope(spark):
        labelled_df = (
            findings.select(*columns).filter("is_secret IS NOT NULL").distinct()
        )
        sample = stage_to_parquet(
            labelled_df.orderBy(F.xxhash64(F.lit(seed), *columns)).limit(max_findings)
        )
        cues = {
            context: _fit_cue_weights(sample, words)
            for context, words in _context_word_columns().items()
        }
        if sample.isEmpty():
            return SecretClassifier(dictionary, cues, ("1D",))

        train_df = stage_to_parquet(
            sample.select(
                *_feature_columns(dictionary, cues),
                F.col("is_secret").cast("double").alias("label"),
            )
        )
        feature_names = train_df.columns[:-1]
        model_path = new_staging_path(spark)
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
        )
        forest.fit(
            VectorAssembler(inputCols=feature_names, outputCol="features").transform(
                train_df
            )
        ).save(model_path)
        nodes = {
            (tree_id, node.id): node
            for tree_id, node in spark.read.parquet(f"{model_path}/data").collect()
        }
    return SecretClassifier(
        dictionary,
        cues,
        tuple(_tree_to_sql(nodes, feature_names, tree_id) for tree_id in range(trees)),
    )


def _tree_to_sql(
    nodes: Mapping[tuple[int, int], Row],
    feature_names: list[str],
    tree_id: int,
    node_id: int = 0,
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{1 - node.impurityStats[0] / (sum(node.impurityStats) or 1)}D"
    left, right = (
        _tree_to_sql(nodes, feature_names, tree_id, child)
        for child in (node.leftChild, node.rightChild)
    )
    condition = f"{feature_names[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]}D"
    return f"CASE WHEN {condition} THEN {left} ELSE {right} END"


def _split_identifiers(text: Column) -> Column:
    """Tokenize text into lowercase words, splitting camelCase and snake_case identifiers."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(_NAME_PART), 0), lambda part: F.lower(part)
    )


def _context_word_columns() -> dict[str, Column]:
    """Return a word array for each context of a finding: its path, the preceding word and other nearby words."""
    before = F.reverse(_split_identifiers(text_or_empty("before")))
    after = _split_identifiers(text_or_empty("after"))
    return {
        "path": _split_identifiers(text_or_empty("path")),
        "previous": F.slice(before, 1, 1),
        "nearby": F.concat(F.slice(before, 2, 2), F.slice(after, 1, 2)),
    }


def _fit_cue_weights(sample: DataFrame, words: Column) -> dict[str, float]:
    """Return the log-odds of the words that best separate true positives from false positives."""
    counts = [
        F.count_if("is_secret").alias("secret"),
        F.count_if(~F.col("is_secret")).alias("harmless"),
    ]
    totals = sample.agg(*counts).first()
    p_secret, p_harmless = (
        (F.col(name) + 1) / (totals[name] + 2) for name in ("secret", "harmless")
    )
    word_counts = (
        sample.select("is_secret", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(*counts)
    )
    log_odds = F.log(p_secret / p_harmless)
    variance = 1 / (F.col("secret") + 1) + 1 / (F.col("harmless") + 1)
    significant_words = word_counts.filter(log_odds * log_odds > 4 * variance).orderBy(
        F.desc((p_secret - p_harmless) * log_odds), "word"
    )
    return dict(significant_words.limit(CUE_WORDS).select("word", log_odds).collect())


def _feature_columns(
    dictionary: tuple[str, ...], cues: Mapping[str, Mapping[str, float]]
) -> list[Column]:
    value = text_or_empty("value")
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_sql = ", ".join(
        f"'{word}'" for word in ("", *filter(str.isalpha, dictionary))
    )
    covered_chars = F.expr(
        f"aggregate(regexp_extract_all(coalesce(value, ''), r'{_NAME_PART}', 0), 0, "
        f"(total, part) -> total + if(lower(part) IN ({dictionary_sql}), length(part), 0))"
    )
    features = {
        "value_length": length,
        "transitions": (F.regexp_count(value, F.lit(_CHARACTER_RUN)) - 1) / length,
        "repeats": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        "letters": F.regexp_count(value, F.lit(r"\p{L}")) / length,
        "dictionary_coverage": covered_chars / length,
    }
    for context, words in _context_word_columns().items():
        log_odds = F.map_from_arrays(
            F.lit(["", *cues[context]]), F.lit([0.0, *cues[context].values()])
        )
        weights = F.array_compact(F.transform(words, lambda word: log_odds[word]))
        features[f"{context}_cue"] = F.aggregate(
            weights, F.lit(0.0), lambda acc, weight: acc + weight
        )
    return [feature.cast("double").alias(name) for name, feature in features.items()]
