"""Language identification by error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.arrow import row_slices
from logsift.llm.tables import cut_lineage

UNDETERMINED = "und"
#: Labelled rows that the classifiers are fitted on, about, for each language.
FIT_ROWS = 5_000
#: Buckets that byte 2- to 4-grams are hashed to; a power of two.
BUCKETS = 1 << 15
#: Bytes looked at together, which bounds memory for long texts.
BLOCK_BYTES = 1 << 18
#: Below this lead of the nearest codeword over the next, a text is ambiguous.
LEAST_LEAD = 0.02
#: Languages for which the code has every way to divide them in two; for more it draws columns.
EXHAUSTIVE = 6
_LETTER = regex.compile(r"\p{L}")


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all byte 2-, 3- and 4-grams of the lower-cased text, a block at a time."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b"  ", dtype=np.uint8)
    for start in range(0, len(raw) - 3, BLOCK_BYTES):
        part = raw[start:start + BLOCK_BYTES + 3].astype(np.uint32)
        two = part[:-3] | part[1:-2] << 8
        three = two | part[2:-1] << 16
        grams = np.concatenate([two, three | 1 << 30, three ^ part[3:] * np.uint32(0x01010193) ^ np.uint32(1 << 31)])
        yield (grams * np.uint32(2654435761)) >> np.uint32(32 - (BUCKETS.bit_length() - 1))


def codewords(languages: int) -> np.ndarray:
    """A codeword of -1 and 1 for each language (rows); columns are the binary questions.

    Up to ``EXHAUSTIVE`` languages every division into two groups is asked once,
    so two codewords differ in half of the bits.  More languages take the columns
    of a fixed draw, 15 for each doubling.
    """
    if languages <= EXHAUSTIVE:
        columns = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest] or [(1,)]
    else:
        draw = np.random.default_rng(languages)
        columns = [c for c in draw.choice((-1, 1), size=(15 * (languages - 1).bit_length(), languages)) if abs(c.sum()) < languages]
    return np.array(columns, dtype=np.int8).T


@dataclass(frozen=True)
class LanguageCode:
    """Fitted binary classifiers and the code that turns their answers into a language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    scales: np.ndarray
    trust: np.ndarray

    def answers(self, text: str) -> np.ndarray:
        """Each classifier's mean weight over the n-grams of the text, in its own unit."""
        total, grams = np.zeros(self.code.shape[1]), 0
        for buckets in ngram_buckets(text):
            seen = np.bincount(buckets, minlength=BUCKETS) if len(buckets) > BUCKETS else None
            total += (seen @ self.weights) if seen is not None else self.weights[buckets].sum(axis=0, dtype=np.float64)
            grams += len(buckets)
        return total / max(grams, 1) / self.scales

    def decode(self, answers: np.ndarray) -> tuple[str, float, bool]:
        """The language of the nearest codeword by weighted loss, its share of belief, and whether it is ambiguous."""
        losses = (self.trust * np.exp(-self.code * np.clip(answers, -3, 3))).sum(axis=1)
        belief = np.exp(-4 * (losses - losses.min()))
        belief /= belief.sum()
        order = np.argsort(losses, kind="stable")
        lead = 1.0 if len(order) == 1 else (losses[order[1]] - losses[order[0]]) / losses[order[1]]
        return self.languages[order[0]], float(belief[order[0]]), bool(lead < LEAST_LEAD)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """As ``decode`` for a text; one without a letter, or any when nothing was learned, is ``und`` with score 0."""
        return self.decode(self.answers(text)) if text and self.languages and _LETTER.search(text) else (UNDETERMINED, 0.0, False)


def _bounded_sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, fit_rows: int) -> tuple[list[str], DataFrame]:
    """About ``fit_rows`` rows of each language, chosen by a hash of their id and text length."""
    counts = dict(labelled.groupBy(lang_col).count().collect())
    languages = sorted(counts)
    chance = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, fit_rows / counts[k]))), F.col(lang_col)) \
        if languages else F.lit(0.0)
    draw = F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(1_000_003)) / 1_000_003
    chosen = labelled.where(draw < chance).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    return languages, cut_lineage(chosen.repartition(8))


def fit_language_code(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                      fit_rows: int = FIT_ROWS) -> LanguageCode:
    """Fits one binary n-gram classifier per bit of the languages' codewords.

    Rows without a text or language are left out.  The fit uses a bounded sample
    of about ``fit_rows`` whole texts per language.  A classifier weighs each
    n-gram by how much commoner it is among languages with a 1 than among those
    with a -1 in its column.  How far the sample agrees with a bit, for each
    language, sets how much that bit counts in decoding.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    languages, sample = _bounded_sample(labelled, id_col, text_col, lang_col, fit_rows)
    at = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(at), BUCKETS), dtype=np.int64)
        for langs, texts in row_slices(batches, "lang", "text"):
            for lang, text in zip(langs, texts):
                for buckets in ngram_buckets(text):
                    found[at[lang]] += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], ["counts"])

    counts = sum((np.frombuffer(r.counts, dtype=np.int64).reshape(-1, BUCKETS)
                  for r in sample.mapInArrow(count, "counts binary").toLocalIterator()),
                 start=np.zeros((len(at), BUCKETS), dtype=np.int64))
    code = codewords(len(languages)) if languages else np.zeros((0, 1), dtype=np.int8)
    shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    weights = np.zeros((BUCKETS, code.shape[1]), dtype=np.float32)
    for bit in range(code.shape[1]):
        if (code[:, bit] == -1).any():
            weights[:, bit] = np.log(shares[code[:, bit] == 1].mean(axis=0) / shares[code[:, bit] == -1].mean(axis=0))
    plain = LanguageCode(languages, code, weights, np.ones(code.shape[1]), np.ones(code.shape))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, *code.shape))
        for langs, texts in row_slices(batches, "lang", "text"):
            for lang, text in zip(langs, texts):
                answers = plain.answers(text)
                totals[:, at[lang]] += np.array([np.ones(len(answers)), np.abs(answers), answers * code[at[lang]] > 0])
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()])], ["totals"])

    rows, sizes, right = sum((np.frombuffer(r.totals).reshape(3, *code.shape)
                              for r in sample.mapInArrow(judge, "totals binary").toLocalIterator()),
                             start=np.zeros((3, *code.shape)))
    scales = np.maximum(sizes.sum(axis=0) / np.maximum(rows.sum(axis=0), 1), 1e-6)
    trust = (right + 1) / (rows + 2)
    return LanguageCode(languages, code, weights, scales, trust / trust.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, code: LanguageCode, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for the whole text of every row.

    A null text, one without a letter, or any text when nothing was learned is
    ``und`` with score 0.  Ambiguous texts lie about as near to a second language.
    Only the text counts, so equal texts get equal answers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in row_slices(batches, "doc_id", "text"):
            langs, scores, unsure = zip(*map(code.identify, texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, lang_pred string, score double, ambiguous boolean"))


def drop_undetermined(docs: DataFrame, code: LanguageCode, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose language is ``und``, each judged by its own text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [code.identify(t)[0] != UNDETERMINED for (texts,) in row_slices(iter([batch]), text_col) for t in texts]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
