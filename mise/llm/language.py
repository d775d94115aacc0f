"""Language identification by conditional compression.

For each language a raw-content zstandard dictionary is made from excerpts
of labelled texts. A text is compressed with every dictionary; the language
whose dictionary makes it smallest wins. Long texts are compressed piece by
piece, as a dictionary helps most at the start: so the verdict doesn't depend
on length. A text that two languages compress
alike, within a share of its compressed size, is rejected: it is in neither
language, or in no language at all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.common import values

UNKNOWN = "und"
LEVEL = 6
PIECE_BYTES = 8192    # texts are compressed in pieces, each helped by the dictionary anew


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]


def fit_languages(labelled: DataFrame, documents: int = 600, excerpt_chars: int = 4096,
                  dictionary_bytes: int = 65536) -> LanguageModel:
    """Build one dictionary per value of ``lang`` from ``labelled`` (text, lang).

    The model is fitted on a bounded sample: per language, about the
    ``documents`` different texts with the smallest hashes, ``excerpt_chars``
    of each at most. Counts of different texts set how small a hash must be,
    so tasks pass on sampled texts only and no language meets in one task.
    Lines that occur more than once in the sample (notices, passages shared
    between languages) are left out, and each document gives a short piece,
    so that no single text fills a dictionary. Rows with null or empty text
    or null lang teach nothing; no rows give a model that knows no language.
    """
    hashed = labelled.where("lang IS NOT NULL AND text <> ''").select(
        "lang", F.xxhash64("text").alias("order"), "text")
    limits = [(r.lang, min(2**64 - 1, 2**64 * documents // max(1, r.texts)) - 2**63)
              for r in hashed.groupBy("lang").agg(
                  F.approx_count_distinct("order").alias("texts")).collect()]
    if not limits:
        return LanguageModel((), ())
    highest = F.create_map(*[F.lit(x) for pair in limits for x in pair])[F.col("lang")]
    sample = (hashed.where(F.col("order") <= highest).groupBy("lang", "order")
              .agg(F.min(F.substring("text", 1, excerpt_chars)).alias("text")).collect())
    lines = Counter(line for row in sample for line in set(row.text.split("\n")))
    pieces = defaultdict(list)
    for row in sorted(sample, key=lambda r: (r.lang, r.order)):
        own = "\n".join(x for x in row.text.split("\n") if lines[x] == 1)
        pieces[row.lang].append(own.encode())
    model = {}
    for lang, texts in pieces.items():
        share = max(256, dictionary_bytes // len(texts))
        model[lang] = b"\n".join(t[:share] for t in texts if t)[-dictionary_bytes:]
    names = tuple(sorted(model))
    return LanguageModel(names, tuple(model[n] for n in names))


def _compressors(model: LanguageModel) -> list[zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
    out = []
    for content in model.dictionaries:
        held = zstandard.ZstdCompressionDict(content or b"\n" * 8,
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=settings)
        out.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings))
    return out


def classify(text: str | None, languages: tuple[str, ...], compressors: list,
             min_margin: float) -> tuple[str, float, bool]:
    if not text or not languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, True
    data = text.encode("utf-8", "surrogatepass")
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    sizes = [sum(len(c.compress(piece)) for piece in pieces) for c in compressors]
    best = min(sizes)
    score = 1 / sum(2.0 ** max(best - size, -1000) for size in sizes)
    narrow = sorted(sizes)[1] - best < min_margin * best if len(sizes) > 1 else False
    return languages[sizes.index(best)], score, narrow


def identify_language(text: Column, model: LanguageModel,
                      min_margin: float = 0.02) -> Column:
    """A struct per text: ``language``, ``score`` (0 to 1) and ``rejected``.

    The score is the winner's share when each language weighs 2^-bytes.
    ``rejected`` marks texts whose two smallest sizes differ by less than
    the share ``min_margin`` of the smallest. Clean texts of a learned
    language differ by more, even short ones; most texts of other languages
    don't, but some of a few words do. Null, empty and letterless texts are
    ``und`` with score 0 and are rejected. Ties go to the first language in
    alphabetical order.
    """
    kind = pa.struct([("language", pa.string()), ("score", pa.float64()),
                      ("rejected", pa.bool_())])

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _compressors(model)
        for texts in batches:
            rows = [classify(t, model.languages, compressors, min_margin)
                    for t in values(texts)]
            yield pa.array([dict(zip(("language", "score", "rejected"), r, strict=True))
                            for r in rows], kind)

    return F.arrow_udf(identify, "language string, score double, rejected boolean")(text)
