"""Toxic spans by a linear-chain conditional random field.

Only documents are labelled, so token labels are derived: a word or word stem
that is much commoner in toxic documents is evidence, and a token with evidence
in a toxic document counts as toxic.  The field has two states per token, a
weight for the evidence and one for toxic neighbours; forward-backward
marginals give each token's probability, and a document's score is the
probability that any of its tokens is toxic.

Tokens without evidence far from any other evidence stay clean, so only the
stretches around evidence are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.storage import saved
from stockcast.llm.word_hashing import LETTERS, mix, shingle_set, utf8, words_of

_STEMS = (5, 6)  # bytes
_BATCH_BYTES = 1 << 22
_FILTER = 1 << 21
_SKETCH = 4
_GAP = 8  # tokens without evidence that end a stretch


@dataclass
class ToxicityModel:
    """Evidence by feature hash (sorted), and the weights of evidence, bias and a toxic neighbour."""

    features: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray


def _cells(features: np.ndarray) -> np.ndarray:
    return (features & np.uint64(_FILTER - 1)).astype(np.int64)


def _tokens(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Blocks of texts: number of the first, their borders, and each word's text, start, end and features."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= _BATCH_BYTES):
            size += len(texts[last]) + 1
            last += 1
        data = np.frombuffer(b"\n".join(texts[first:last]), dtype=np.uint8)
        starts, ends, whole, *stems = words_of(data, LETTERS, _STEMS)
        borders = np.cumsum([0, *(len(t) + 1 for t in texts[first:last])])
        owner = np.searchsorted(borders, starts, side="right") - 1 + first
        yield first, borders, owner, starts, ends, [whole] + [mix(s + np.uint64(k)) for k, s in enumerate(stems, 1)]
        first = last


def _look_up(model: ToxicityModel, maybe: np.ndarray, kinds: list[np.ndarray]) -> np.ndarray:
    """Each token's strongest evidence, 0 where there is none."""
    out = np.zeros(len(kinds[0]))
    if len(model.features):
        for features in kinds:
            rows = np.flatnonzero(maybe[_cells(features)])
            at = np.minimum(np.searchsorted(model.features, features[rows]), len(model.features) - 1)
            found = model.features[at] == features[rows]
            np.maximum.at(out, rows[found], model.evidence[at[found]])
    return out


def _filter(features: np.ndarray) -> np.ndarray:
    maybe = np.zeros(_FILTER, dtype=bool)
    maybe[_cells(features)] = True
    return maybe


def _stretches(owner: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens with evidence, the stretch each belongs to, and its place there (from 1)."""
    hits = np.flatnonzero(evidence)
    if not len(hits):
        return hits, hits, hits
    new = np.append(True, (owner[hits[1:]] != owner[hits[:-1]]) | (np.diff(hits) > _GAP))
    stretch = np.cumsum(new) - 1
    return hits, stretch, hits - hits[new][stretch] + 1


def _marginals(evidence: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of toxic tokens and of toxic neighbours, for rows of tokens (rows, length)."""
    pull = np.exp(np.clip(weights[0] * evidence + weights[1], -50, 50))
    stay = np.exp(np.clip(weights[2], -20, 20))
    n, length = evidence.shape
    forward, backward = np.empty((length, 2, n)), np.ones((length, 2, n))
    clean, toxic = np.ones(n), pull[:, 0]
    for i in range(length):
        if i:
            clean, toxic = clean + toxic, (clean + stay * toxic) * pull[:, i]
        total = clean + toxic
        clean, toxic = clean / total, toxic / total
        forward[i] = clean, toxic
    for i in range(length - 2, -1, -1):
        clean, toxic = backward[i + 1, 0], backward[i + 1, 1] * pull[:, i + 1]
        after = np.stack([clean + toxic, clean + stay * toxic])
        backward[i] = after / after.sum(axis=0)
    both = forward * backward
    single = (both[:, 1] / both.sum(axis=1)).T
    pair = forward[:-1, 1] * stay * pull.T[1:] * backward[1:, 1]
    rest = forward[:-1].sum(axis=1) * backward[1:, 0] + forward[:-1, 0] * pull.T[1:] * backward[1:, 1]
    return single, (pair / (pair + rest)).T


def _token_probabilities(weights: np.ndarray, stretch: np.ndarray, place: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Probability of being toxic for each token with evidence."""
    out = np.zeros(len(place))
    if not len(place):
        return out
    length = np.zeros(stretch[-1] + 1, dtype=np.int64)
    np.maximum.at(length, stretch, place + 2)
    size = np.ceil(np.log2(length)).astype(np.int64)
    for k in np.unique(size):
        rows = np.flatnonzero(size == k)
        number = np.full(len(length), -1)
        number[rows] = np.arange(len(rows))
        own = np.flatnonzero(number[stretch] >= 0)
        tokens = np.zeros((len(rows), 1 << int(k)))
        tokens[number[stretch[own]], place[own]] = evidence[own]
        out[own] = _marginals(tokens, weights)[0][number[stretch[own]], place[own]]
    return out


def _counted(sample: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """``(feature, docs)``: in how many texts each feature, or each wanted one, occurs."""
    known = sample.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = None if known.value is None else _filter(known.value)
        for batch in batches:
            for _, _, owner, _, _, kinds in _tokens([utf8(t.as_py()) for t in batch.column("text")]):
                features, texts = np.concatenate(kinds), np.tile(owner, len(kinds))
                if maybe is not None:
                    keep = maybe[_cells(features)]
                    features, texts = features[keep], texts[keep]
                order = np.lexsort((texts, features))
                features, texts = features[order], texts[order]
                once = np.append(True, (features[1:] != features[:-1]) | (texts[1:] != texts[:-1]))[: len(order)]
                found, docs = np.unique(features[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(docs)], ["feature", "docs"])

    return sample.select("text").mapInArrow(count, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs"))


def _with_sketch(texts: DataFrame) -> DataFrame:
    """Adds the least of the text's shingle hashes under a few orders; near copies share most of them."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, _SKETCH + 1, dtype=np.uint64))
        for batch in batches:
            least = np.zeros((_SKETCH, len(batch)), dtype=np.uint64)
            for row, text in enumerate(batch.column("text")):
                shingles = shingle_set(text.as_py())
                if len(shingles):
                    least[:, row] = [mix(shingles ^ salt).min() for salt in salts]
            columns = [pa.array(x.view(np.int64)) for x in least]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *(f"least{i}" for i in range(_SKETCH))])

    schema = texts.select("*", *(F.lit(0).cast("long").alias(f"least{i}") for i in range(_SKETCH))).schema
    return texts.mapInArrow(sketch, schema)


def _fit_weights(evidence: np.ndarray, labels: np.ndarray, steps: int = 300) -> np.ndarray:
    """Maximise the penalised likelihood of token labels (rows, length) by its gradient."""
    weights, first, second = np.array([1.0, -3.0, 0.0]), np.zeros(3), np.zeros(3)
    pairs = labels[:, 1:] * labels[:, :-1]
    for step in range(1, steps + 1):
        single, pair = _marginals(evidence, weights)
        off = labels - single
        slope = np.array([(off * evidence).sum(), off.sum(), (pairs - pair).sum()]) / len(labels) - 0.01 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labelled_rows: int = 40_000,
    most_features: int = 200_000,
    chance_features: float = 0.05,
    fit_stretches: int = 10_000,
) -> ToxicityModel:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, toxic 0/1)``.

    At most ``labelled_rows`` labels, chosen by a hash of their id, take part;
    their texts are read whole.  Half of them give the evidence of words and
    stems, the other half the field's weights, so that chance evidence is not
    trusted; about ``chance_features`` of the words and stems kept should be
    there by chance.  Without labels of both kinds the model finds nothing toxic.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    )
    found = saved(
        _with_sketch(
            docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("toxic", "text", F.xxhash64("doc_id", "text").alias("row"))
        ),
        "labelled-texts",
    )
    # The words of one text that was copied many times are no evidence: keep one of its copies.
    first = found.select("row", *(F.min("row").over(Window.partitionBy(f"least{i}")).alias(f"first{i}") for i in range(_SKETCH)))
    first = first.where(" and ".join(f"row = first{i}" for i in range(_SKETCH))).select("row").distinct()
    half = F.pmod(F.xxhash64("row"), F.lit(2)) == 0
    sample = saved(found.join(F.broadcast(first), "row").select("toxic", "text", half.alias("for_words")), "labelled-sample")
    words = sample.where("for_words")
    sizes = dict(words.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    nothing = ToxicityModel(np.empty(0, np.uint64), np.empty(0), np.array([0.0, -50.0, 0.0]))
    if not toxic or not clean:
        return nothing
    common = _counted(words.where("toxic = 1"), None).where("docs > 1").orderBy(F.desc("docs"), "feature").limit(most_features).toArrow()
    features = common["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    features, in_toxic = features[order], common["docs"].to_numpy()[order]
    others = saved(_counted(words.where("toxic = 0"), features).where("docs > 0"), "clean-counts")
    wanted = saved(docs.sparkSession.createDataFrame(pa.table({"feature": features.view(np.int64)})), "toxic-features")
    elsewhere = others.join(wanted, "feature", "left_semi").toArrow()
    in_clean = np.zeros(len(features))
    in_clean[np.searchsorted(features, elsewhere["feature"].to_numpy().view(np.uint64))] = elsewhere["docs"].to_numpy()
    share = toxic / (toxic + clean)
    evidence = np.log((in_toxic + 5 * share) / (in_clean + 5 * (1 - share))) - np.log(toxic / clean)
    # Keep what chance would hardly give, however many features were tried.
    rate = in_toxic / (in_toxic + in_clean)
    surprise = in_toxic * np.log(rate / share) + in_clean * np.log(np.maximum(1 - rate, 1e-300) / (1 - share))
    strong = (rate > share) & (surprise >= np.log(max(1, len(features)) / chance_features))
    model = ToxicityModel(features[strong], evidence[strong], nothing.weights)
    known = docs.sparkSession.sparkContext.broadcast(model)
    width = 4 * _GAP

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = _filter(known.value.features)
        for batch in batches:
            is_toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for _, _, owner, _, _, kinds in _tokens([utf8(t.as_py()) for t in batch.column("text")]):
                found = _look_up(known.value, maybe, kinds)
                hits, stretch, place = _stretches(owner, found)
                inside = place < width - 1
                hits, stretch, place = hits[inside], stretch[inside], place[inside]
                rows = np.zeros((int(stretch[-1]) + 1 if len(stretch) else 0, width))
                rows[stretch, place] = found[hits]
                label = np.zeros(len(rows), dtype=np.int64)
                label[stretch] = is_toxic[owner[hits]]
                cuts = pa.array(np.arange(0, rows.size + 1, width), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(label), pa.ListArray.from_arrays(cuts, pa.array(rows.ravel()))], ["toxic", "evidence"]
                )

    rows = (
        sample.where("not for_words").mapInArrow(stretches, "toxic long, evidence array<double>")
        .orderBy(F.xxhash64("evidence"), "toxic").limit(fit_stretches).toArrow()
    )
    if not len(rows):
        return nothing
    tokens = rows["evidence"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    marked = (tokens > 0) & (rows["toxic"].to_numpy() == 1)[:, None]
    model.weights = _fit_weights(tokens, marked.astype(float))
    return model


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxic_score`` and ``toxic_spans`` added; only ``text`` is read.

    ``toxic_score`` is the probability that any token is toxic, 0 for NULL and
    empty texts.  ``toxic_spans`` holds ``(start, end)`` of the tokens that are
    toxic rather than not, in characters from 0.  Columns of these two names
    are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("toxic_score", "toxic_spans")
    spans = F.array().cast("array<struct<start:int,end:int>>")
    schema = kept.select("*", F.lit(0.0).alias("toxic_score"), spans.alias("toxic_spans")).schema
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        maybe = _filter(model.features)
        for batch in batches:
            texts = [utf8(t.as_py()) for t in batch.column("text")]
            clean, found = np.zeros(len(texts)), [[] for _ in texts]
            for first, borders, owner, starts, ends, kinds in _tokens(texts):
                evidence = _look_up(model, maybe, kinds)
                hits, stretch, place = _stretches(owner, evidence)
                likely = _token_probabilities(model.weights, stretch, place, evidence[hits])
                np.add.at(clean, owner[hits], np.log1p(-np.minimum(likely, 1 - 1e-12)))
                for hit in hits[likely > 0.5]:
                    doc = owner[hit]
                    found[doc].append((starts[hit] - borders[doc - first], ends[hit] - borders[doc - first]))
            for text, own in zip(texts, found, strict=True):
                if own:  # bytes to characters
                    place = np.cumsum([0, *((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
                    own[:] = [{"start": int(place[a]), "end": int(place[b])} for a, b in own]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(0.0 - np.expm1(clean)), pa.array(found, span)],
                [*batch.schema.names, "toxic_score", "toxic_spans"],
            )

    return kept.mapInArrow(tag, schema)
