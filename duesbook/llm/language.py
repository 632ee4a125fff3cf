"""Language identification by compression.

Each language is a raw-content zstandard dictionary of its training text.  A
text is compressed with every dictionary, and the smallest result names its
language.  Where the two smallest are nearly equal, no language fits clearly
and the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Training texts of each language.
TEXTS = 100
#: A text is compressed in pieces, so that it can't serve as its own dictionary.
PIECE_BYTES = 8192
#: How hard the compressor searches: lower levels overlook matches in short texts, much higher ones cost more than they gain.
LEVEL = 9

#: Runs without a letter; an accent that follows no letter belongs to none.
_NO_LETTERS = regex.compile(r"(?:^\p{M}+|[^\p{L}\p{M}]\p{M}*+)+")


def _letters(text: str) -> bytes:
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", texts: int = TEXTS) -> list[tuple[str, bytes]]:
    """The dictionary text of each language, the most frequent language first.

    About `texts` rows of each language are used, each with its whole text.  They
    are chosen by a hash of the text, so repeated texts count once.  Rows without
    text or language are ignored.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(1e6 * texts / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])
    chosen = chosen.distinct().toPandas().sort_values(["lang", "text"])
    found = {lang: b" ".join(map(_letters, own)) for lang, own in chosen.groupby("lang")["text"]}
    return [(lang, found[lang]) for lang in sorted(found, key=lambda k: (-counts[k], k)) if found[lang]]


def _compressors(languages: list[tuple[str, bytes]]) -> list[zstandard.ZstdCompressor]:
    out = []
    for _, text in languages:
        d = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False))
    return out


def _classify(languages: list[tuple[str, bytes]], text_column: str, min_margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(languages)
        for batch in batches:
            names, margins, clear = [], [], []
            for text in batch.column(text_column):
                letters = _letters(text.as_py() or "")
                name, margin = UNKNOWN, 0.0
                if letters and languages:
                    pieces = [letters[k : k + PIECE_BYTES] for k in range(0, len(letters), PIECE_BYTES)]
                    sizes = [sum(len(c.compress(p)) for p in pieces) for c in compressors]
                    best = sizes.index(min(sizes))
                    name, margin = languages[best][0], 1 - sizes[best] / min([*sizes[:best], *sizes[best + 1 :]], default=2 * sizes[best])
                names.append(name), margins.append(margin)
                clear.append(name != UNKNOWN and margin >= min_margin)
            new = [pa.array(names, pa.string()), pa.array(margins, pa.float64()), pa.array(clear, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "language", "margin", "accepted"])
    return run


def identify_language(documents: DataFrame, languages: list[tuple[str, bytes]], text_column: str = "text", min_margin: float = 0.002) -> DataFrame:
    """Add columns language, margin and accepted, in place of any of these names.

    margin (0 to 1) is how much smaller the best result is than the next.  Texts
    that are null or have no letter are `und`, as are all if no language was
    learned; these are not accepted, nor are texts with a margin under
    `min_margin`.  Ties go to the more frequent language.  Every row stays, repeated ones too.
    """
    rows = documents.drop("language", "margin", "accepted")
    schema = rows.select("*", F.lit("").alias("language"), F.lit(0.0).alias("margin"), F.lit(True).alias("accepted")).schema
    return rows.mapInArrow(_classify(languages, text_column, min_margin), schema)
