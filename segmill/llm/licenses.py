"""License detection with a paragraph classifier. The scan is a single projection of built-in functions."""

import json
import random
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_remove,
    col,
    concat,
    crc32,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    lower,
    pmod,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from segmill.llm.documents import doc_id, text_string
from segmill.llm.license_templates import (
    LICENSE_FAMILIES,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    PROPRIETARY,
    LicenseFamily,
)
from segmill.runtime import checkpoint

UNKNOWN = "unknown"

# A newline ends a paragraph unless it is a line wrap, i.e. a single newline after a letter, digit or comma.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<![\p{L}\p{N},]\r?\n))"

_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"

_MODEL_SCHEMA = (
    "classes array<string>, intercepts array<double>, templates array<array<array<string>>>, "
    "buckets array<map<string, array<double>>>"
)

_FINDING_SCHEMA = "struct<paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>"

# Per-paragraph search state: the unmatched n-grams, the findings so far, and whether to continue.
_SEARCH_STATE_SCHEMA = (
    f"struct<grams: array<string>, found: array<{_FINDING_SCHEMA}>, open: boolean>"
)

# Fraction of the examples held out from training and used for calibration.
_HOLDOUT_FRACTION = 0.2


@dataclass(frozen=True)
class LicenseClassifier:
    """Multinomial logistic regression over a paragraph's binary unigram and bigram features.

    ``classes`` lists ``UNKNOWN`` and the license families. ``weights`` has one row per n-gram, all built from
    the vocabulary in ``words``. ``templates`` holds the bigrams of each name and notice, grouped by class.
    """

    classes: list[str]
    words: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]

    def scan(self, docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
        """Classify every paragraph of every document, without a shuffle.

        Returns ``doc_id``, ``license``, ``families`` and ``findings`` for every row. A finding is a paragraph
        that is more likely than not a license. It holds the zero-based paragraph index, the most likely
        ``family`` and its ``probability``, the ``similarity`` to that family (the highest fraction of a
        template's bigrams found in the paragraph), and ``confirmed``, which is true if the similarity reaches
        ``min_similarity``. ``families`` lists the confirmed families in order of appearance, and ``license`` is
        the first of them, or ``UNKNOWN`` if there are none. Many open licenses start with "all rights
        reserved", so ``PROPRIETARY`` is only chosen when it is the sole confirmed family.

        A paragraph may contain several licenses. After each confirmed family, the n-grams not matched by its
        templates are classified again, and the result is reported only if it is also confirmed.

        Null and empty texts have no findings. Ties go to the family listed first. Null ids and duplicate rows
        are scanned like any other row, extra columns are ignored, and empty input returns no rows.
        """
        paragraphs = transform(
            _split_paragraphs(),
            lambda paragraph: _extract_known_ngrams(paragraph, self.words),
        )
        findings = _bind_once(
            self._as_constant(),
            lambda model: _detect_licenses(paragraphs, model, min_similarity),
        )
        scanned = docs.select(doc_id(), findings.alias("findings"))
        families = "array_distinct(filter(findings, found -> found.confirmed).family)"
        primary = f"coalesce(get(array_remove({families}, '{PROPRIETARY}'), 0), get({families}, 0), '{UNKNOWN}')"
        return scanned.selectExpr(
            "doc_id", f"{primary} AS license", f"{families} AS families", "findings"
        )

    def _as_constant(self) -> Column:
        # Spark map lookups are linear scans, so hash the weights into an array of small maps.
        buckets = [{} for _ in self.weights]
        for ngram, row in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = row
        model = {
            "classes": self.classes,
            "intercepts": self.intercepts,
            "templates": self.templates,
        }
        return _nested_literal(model | {"buckets": buckets}, _MODEL_SCHEMA)


def train_license_classifier(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    background_paragraphs: int = 1_000,
) -> LicenseClassifier:
    """Train the classifier on the names and notices of ``families``, with and without background text.

    The unknown class is trained on hard negatives and on a hash-based sample of at most
    ``background_paragraphs`` paragraphs from ``docs`` that match no template. 20% of the examples are held
    out to fit a temperature and an offset for the unknown class. ``docs`` may be empty.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *families]
    sentences = [(0, sentence, False) for sentence in HARD_NEGATIVES]
    for label, family in enumerate(families.values(), 1):
        sentences += [(label, text, True) for text in family.names + family.notices]
        sentences += [
            (label, grant.format(name), False)
            for grant, name in product(GRANT_TEMPLATES, family.names)
        ]
        sentences += [
            (label, notice, False) for notice in family.notices * len(GRANT_TEMPLATES)
        ]
    texts = _create_literal_df(
        spark, [{"text": text} for _, text, _ in sentences], "text: string"
    )
    tokenized = [
        row[0]
        for row in texts.select(array_remove(_tokenize(col("text")), "")).collect()
    ]

    examples, templates = [], [[] for _ in classes]
    for (label, _, is_template), words in zip(sentences, tokenized, strict=True):
        bigrams = sorted(set(map(" ".join, zip(words, words[1:], strict=False))))
        examples.append((label, {*words, *bigrams}))
        if is_template:
            templates[label].append(bigrams or words)
    known_words = sorted({word for words in tokenized for word in words})
    vocabulary = sorted(set().union(*(ngrams for _, ngrams in examples)))

    background = _sample_background_ngrams(
        docs, known_words, templates, background_paragraphs
    )
    rng = random.Random(0)
    examples += [
        (label, ngrams.union(rng.choice(background))) for label, ngrams in examples
    ]
    examples += [(0, ngrams) for ngrams in background]
    records = [
        {
            "label": label,
            "grams": sorted(ngrams),
            "held_out": rng.random() < _HOLDOUT_FRACTION,
        }
        for label, ngrams in examples
    ]
    intercepts, weights = _fit_logistic_regression(
        _create_literal_df(
            spark, records, "label: int, grams: array<string>, held_out: boolean"
        ),
        vocabulary,
    )
    weights_by_ngram = dict(zip(vocabulary, weights.round(4).tolist(), strict=True))
    return LicenseClassifier(
        classes, known_words, intercepts.round(4).tolist(), weights_by_ngram, templates
    )


def _detect_licenses(
    paragraphs: Column, model: Column, min_similarity: float
) -> Column:
    """Return the license findings for an array of paragraphs, each given as an array of n-grams."""

    def search_paragraph(ngrams, paragraph_index):
        def update_state(state, _):
            prediction = _bind_once(
                _predict_probabilities(state.grams, model), _predict_family
            )
            next_state = _bind_once(
                prediction,
                lambda pred: _confirm_prediction(
                    state, pred, paragraph_index, model, min_similarity
                ),
            )
            return when(state.open, next_state).otherwise(state)

        # Each family is confirmed at most once, so the number of classes bounds the iterations.
        initial_state = struct(ngrams, array(), lit(True)).cast(_SEARCH_STATE_SCHEMA)
        return aggregate(
            model["classes"], initial_state, update_state, lambda state: state.found
        )

    return flatten(transform(paragraphs, search_paragraph))


def _predict_family(chances: Column) -> Column:
    """Return the top family's ``label`` and ``probability``, or null if P(unknown) is at least 0.5."""
    family_probs = F.slice(chances, 2, size(chances))
    label = array_position(family_probs, array_max(family_probs)).cast("int")
    prediction = struct(
        label.alias("label"), array_max(family_probs).alias("probability")
    )
    return when(get(chances, 0) < 0.5, prediction)


def _confirm_prediction(
    state: Column,
    prediction: Column,
    paragraph_index: Column,
    model: Column,
    min_similarity: float,
) -> Column:
    """Return the next search state. If a template confirms the prediction, continue on the unmatched n-grams."""
    templates = get(model["templates"], prediction.label)
    similarity = _max_template_similarity(state.grams, templates)
    confirmed = similarity >= min_similarity
    finding = struct(
        paragraph_index,
        get(model["classes"], prediction.label),
        prediction.probability,
        similarity,
        confirmed,
    )
    is_reported = confirmed | (size(state.found) == 0)
    findings = when(
        is_reported, array_append(state.found, finding.cast(_FINDING_SCHEMA))
    ).otherwise(state.found)

    bigrams = flatten(
        F.filter(
            templates,
            lambda template: _template_containment(state.grams, template)
            >= min_similarity,
        )
    )
    matched_ngrams = concat(bigrams, split(array_join(bigrams, " "), " "))
    next_state = struct(
        array_except(state.grams, matched_ngrams), findings, confirmed
    ).cast(_SEARCH_STATE_SCHEMA)
    return when(prediction.isNull(), state.withField("open", lit(False))).otherwise(
        next_state
    )


def _predict_probabilities(ngrams: Column, model: Column) -> Column:
    def lookup_weights(ngram):
        bucket = get(
            model["buckets"], (crc32(ngram) % size(model["buckets"])).cast("int")
        )
        return try_element_at(bucket, ngram)

    def add_weights(logits, weights):
        return when(weights.isNull(), logits).otherwise(
            zip_with(logits, weights, lambda a, b: a + b)
        )

    def normalize(scores):
        total = aggregate(scores, lit(0.0), lambda a, b: a + b)
        return _bind_once(
            total,
            lambda denominator: transform(scores, lambda score: score / denominator),
        )

    def softmax(logits):
        scores = _bind_once(
            array_max(logits),
            lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
        )
        return _bind_once(scores, normalize)

    return aggregate(
        transform(ngrams, lookup_weights), model["intercepts"], add_weights, softmax
    )


def _sample_background_ngrams(
    docs: DataFrame, words: list[str], templates: list, max_paragraphs: int
) -> list[list[str]]:
    """Return the known n-grams of up to ``max_paragraphs`` non-license paragraphs, plus one empty paragraph."""
    stride = max(1, docs.count() // max(max_paragraphs, 1))
    sampled_docs = docs.filter(pmod(xxhash64(doc_id(), text_string()), stride) == 0)
    paragraphs = sampled_docs.select(explode(_split_paragraphs()).alias("paragraph"))
    hashed = paragraphs.select(
        xxhash64("paragraph").alias("draw"),
        _extract_known_ngrams(col("paragraph"), words).alias("grams"),
    )
    all_templates = _nested_literal(
        [template for group in templates for template in group], "array<array<string>>"
    )
    sample = hashed.distinct().orderBy("draw").limit(max_paragraphs)
    rows = sample.select(
        "draw", "grams", _max_template_similarity(col("grams"), all_templates)
    ).collect()
    return [[], *(ngrams for _, ngrams, similarity in sorted(rows) if similarity < 0.5)]


def _fit_logistic_regression(
    examples: DataFrame, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and calibrate the model. Return the per-class intercepts and the (n-gram, class) weight matrix."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary), "grams", "features", binary=True
    )
    vectors = checkpoint(vectorizer.transform(examples).drop("grams"))
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    model = regression.fit(vectors.filter("NOT held_out"))
    holdout = model.transform(vectors.filter("held_out")).select(
        "label", vector_to_array("rawPrediction")
    )
    labels, logits = map(np.array, zip(*holdout.collect(), strict=True))

    # Smooth the targets as in Platt scaling, so perfect holdout accuracy does not make the model overconfident.
    targets = (
        np.eye(model.numClasses)[labels] * len(labels) + 1 / model.numClasses
    ) / (len(labels) + 1)
    is_unknown = np.arange(model.numClasses) == 0

    def log_loss(params):
        scaled = (logits + params[1] * is_unknown) / params[0]
        return -(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        ).sum()

    temperature, offset = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=log_loss
    )
    intercepts = model.interceptVector.toArray() + offset * is_unknown
    return intercepts / temperature, model.coefficientMatrix.toArray().T / temperature


def _split_paragraphs() -> Column:
    return split(text_string(), _PARAGRAPH_BREAK_PATTERN)


def _tokenize(text: Column) -> Column:
    return split(lower(text), _NON_WORD_PATTERN)


def _extract_known_ngrams(text: Column, words: Sequence[str]) -> Column:
    """Return the distinct unigrams and bigrams of ``text`` whose tokens are all in ``words``."""

    def add_bigrams(tokens):
        bigrams = transform(
            tokens, lambda word, i: concat(word, lit(" "), get(tokens, i + 1))
        )
        return array_distinct(
            F.filter(concat(tokens, bigrams), lambda ngram: ngram.isNotNull())
        )

    return _bind_once(
        transform(_tokenize(text), lambda word: when(word.isin(*words), word)),
        add_bigrams,
    )


def _max_template_similarity(ngrams: Column, templates: Column) -> Column:
    return array_max(
        transform(templates, lambda template: _template_containment(ngrams, template))
    )


def _template_containment(ngrams: Column, template: Column) -> Column:
    return size(array_intersect(template, ngrams)) / size(template)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not reuse subexpressions in array functions."""
    return get(transform(array(value), lambda bound: func(bound)), 0)


def _nested_literal(value, data_type: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _create_literal_df(
    spark: SparkSession, records: list[dict], fields: str
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        inline(_nested_literal(records, f"array<struct<{fields}>>"))
    )
