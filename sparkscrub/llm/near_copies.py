"""Groups of texts that are edited copies of one another.

Two texts are near copies if most of their distinct words are the same and
stand in the same order.  Candidates share the minima of several hash functions
over their word pairs, which finds copies with a few words in a hundred edited;
each candidate is then confirmed by a sketch of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.components import connected_components
from sparkscrub.llm.sketch import resemblance
from sparkscrub.session import saved, ship_package

#: Share of common words from which two texts are near copies.  Texts that only
#: quote one passage stay below it unless they hold almost nothing else; so does
#: the bare passage, which would otherwise link them all.
ALIKE = 0.85

#: Groups of hash functions, and functions in each.  Candidates agree in all
#: functions of a group: 96 % of pairs that share three quarters of their word
#: pairs do so in some group.
BANDS, ROWS = 16, 6

#: Hashes in a sketch, which is exact for texts of fewer distinct words.
SKETCH = 128

#: Word pairs hashed at once.
PART = 4096

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 31, (BANDS * ROWS, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, (BANDS * ROWS, 1)).astype(np.uint32)

#: Letters of scripts that put no spaces between words.
UNSPACED = re.compile("[฀-໿က-႟ក-៿々぀-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U000323af]")

# In UTF-8, each of these letters has a byte from 0xE0 on.
_LOW = bytes(range(0xE0))


def split_words(text: str) -> list[bytes]:
    """Words in lower case (A-Z).  In scripts without spaces between words,
    every letter is one."""
    data = text.encode()
    if not text.isascii() and data.translate(None, _LOW):
        data = UNSPACED.sub(r" \g<0> ", text).encode()
    return data.lower().split()


def signature(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the groups of minima, and the sketch; both empty for a text
    without words."""
    from xxhash import xxh64_digest, xxh64_intdigest

    words = split_words(text)
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    hashes = np.frombuffer(b"".join(map(xxh64_digest, words)), ">u8").astype(np.uint64)
    after = np.r_[hashes[1:], np.uint64(0)]
    pairs = (((hashes ^ (after >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15) + after) >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(pairs), PART):
        np.minimum(least, ((pairs[k : k + PART] ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    packed, size = least.tobytes(), ROWS * least.itemsize
    bands = [xxh64_intdigest(packed[k * size : (k + 1) * size], k) for k in range(BANDS)]
    sketch = np.sort(hashes.astype(np.uint32).view(np.int32))
    return np.array(bands, np.uint64).view(np.int64), sketch[np.append(True, sketch[1:] != sketch[:-1])][:SKETCH]


def _signatures(docs: DataFrame, text_col: str) -> DataFrame:
    """``text`` (hash of the whole text), ``bands`` and ``sketch`` of every row."""
    ship_package(docs.sparkSession)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands, sketches = zip(*(signature(t.as_py()) for t in batch.column("text"))) if len(batch) else ((), ())
            lists = []
            for parts, kind in ((bands, np.int64), (sketches, np.int32)):
                ends = np.cumsum([0, *map(len, parts)])
                lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, kind), *parts]))))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *lists], ["text", "bands", "sketch"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    return texts.mapInArrow(signed, "text long, bands array<long>, sketch array<int>")


def near_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``node`` and ``root``: for each text that is a near copy of others, or of
    a near copy of them, its ``xxhash64`` and the smallest one of its group.
    The smallest itself and texts without near copies have no row."""
    signed = saved(_signatures(docs, text_col), "signatures")
    bands = signed.select("text", F.explode("bands").alias("band"))
    # Each band links its texts to one of them, another one in every band.
    mixed = F.col("text").bitwiseXOR(F.col("band"))
    centres = bands.groupBy("band").agg(F.min(mixed).alias("least"), F.max(mixed).alias("most")).where("least <> most")
    pairs = bands.join(centres.selectExpr("band", "least ^ band centre"), "band").where("text <> centre")
    pairs = saved(pairs.select("text", "centre").distinct(), "candidates")
    members = pairs.select("text").unionAll(pairs.select("centre")).distinct()
    sketches = saved(signed.select("text", "sketch").join(members, "text", "left_semi").dropDuplicates(["text"]), "sketches")
    both = pairs.join(sketches, "text").join(sketches.selectExpr("text centre", "sketch other"), "centre")
    alike = both.where(resemblance(F.col("sketch"), F.col("other"), SKETCH) >= ALIKE)
    return connected_components(alike.selectExpr("text a", "centre b"))
