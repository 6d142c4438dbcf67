"""Language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BUCKET_BITS = 16
SIZES = (1, 2, 3)
UNKNOWN = "und"

CHARACTERS_AT_ONCE = 1 << 20

_LETTER = regex.compile(r"\p{L}")


def buckets(text: str, at_once: int = CHARACTERS_AT_ONCE) -> Iterator[np.ndarray]:
    """The bucket of every run of 1 to 3 characters, in lower case, for ``at_once`` characters at a time."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for begin in range(0, len(chars), at_once):
        some = chars[begin : begin + at_once + SIZES[-1] - 1]
        found = []
        run = np.zeros(len(some), dtype=np.uint32)
        for size in SIZES:
            if len(some) < size:
                break
            run = (run[: len(some) - size + 1] ^ some[size - 1 :]) * np.uint32(0x9E3779B1)
            found.append(run[:at_once] >> np.uint32(32 - BUCKET_BITS))
            run = run ^ (run >> np.uint32(15))
        yield np.concatenate(found)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            own = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
            for some in buckets(text.as_py()):
                own += np.bincount(some, minlength=len(own))
            rows[lang] = rows.get(lang, 0) + 1
    for lang, own in counts.items():
        at = np.flatnonzero(own)
        # the number of texts stands in a bucket of its own
        columns = [pa.array([lang] * (len(at) + 1)), pa.array(np.append(at, -1)), pa.array(np.append(own[at], rows[lang]))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by bucket and language: 65,536 rows, one column per language."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total = self.prior + sum(self.weights[some].sum(axis=0, dtype=np.float64) for some in buckets(text))
        best = int(np.argmax(total))
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the n-grams of all texts that have a language.

    Texts are counted where they lie and only sums by language and bucket are
    brought together, at most 65,536 a language. Without labelled texts the
    model knows no language."""
    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang")).dropna()
    sums = rows.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums["lang"].to_pylist()))
    column = np.array([languages.index(name) for name in sums["lang"].to_pylist()], dtype=np.int64)
    bucket, n = sums["bucket"].to_numpy(), sums["n"].to_numpy()
    counts, texts = np.ones((1 << BUCKET_BITS, len(languages))), np.ones(len(languages))
    grams = bucket >= 0
    counts[bucket[grams], column[grams]] += n[grams]
    texts[column[~grams]] = n[~grams]
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identifier(docs: DataFrame, model: LanguageModel):
    """A column function from text to struct<lang, score>.

    The score is the probability of the language among those known, from 0 to
    1. A null text or one without a letter is 'und' with score 0; of equally
    likely languages the first by name is given."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return identify
