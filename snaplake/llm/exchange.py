"""Finds window hashes that occur in more than one place of a corpus.

Documents are dealt into buckets of a few MB. A bucket sends each of its
distinct 64-bit keys, packed with others for the same range of keys, and learns
which of them occur again. A key that a third of all documents share costs a few
bytes a bucket, and no task ever gathers a group of documents. Rows that move are packed arrays, so the
shuffle stays near the size of the keys themselves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Markers only choose candidates, so their upper six bytes do.
MARKER_BITS = np.uint64(2**64 - 2**16)

#: Round 1 carries markers, round 2 windows; round 0 is what a bucket keeps for itself.
PACKED = "bucket long, range long, round int, data binary"


def deal(docs: DataFrame, id_column: str, text: Column, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Documents as (bucket, id, text as UTF-8 bytes), and the total of bytes.

    Buckets follow from the content, so a lost task deals its rows out again as before.
    """
    data = F.coalesce(text.cast("binary"), F.lit(b""))
    total = docs.agg(F.sum(F.octet_length(data))).first()[0] or 0
    count = max(1, -(-total // bucket_bytes))
    spread = F.pmod(F.xxhash64(F.col(id_column), data), F.lit(count))
    return docs.select(spread.alias("bucket"), F.col(id_column).alias("id"), data.alias("text")), total


def _pack(keys: np.ndarray, round_: int) -> bytes:
    data = keys.astype("<u8", copy=False)
    return data.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() if round_ == 1 else data.tobytes()


def _unpack(data: bytes, round_: int) -> np.ndarray:
    if round_ == 2:
        return np.frombuffer(data, "<u8")
    keys = np.zeros((len(data) // 6, 8), np.uint8)
    keys[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return keys.view("<u8").ravel()


#: Odd, so that multiplying by it modulo 2**48 can be undone.
_SPREAD = 0x9E3779B97F4B
_GATHER = pow(_SPREAD, -1, 2**48)


def _times(markers: np.ndarray, factor: int) -> np.ndarray:
    return ((markers >> np.uint64(16)) * np.uint64(factor)) << np.uint64(16)


def spread(markers: np.ndarray) -> np.ndarray:
    """Markers are the least hashes of their windows; this deals them evenly over all ranges of keys, one to one."""
    return _times(markers, _SPREAD)


def gather(markers: np.ndarray) -> np.ndarray:
    """Undoes `spread`."""
    return _times(markers, _GATHER)


def _cuts(keys: np.ndarray, ranges: int) -> tuple[list[int], list[int]]:
    """Of ascending keys, which ranges have any, and where each of these begins; the last entry is the end."""
    of = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    begins = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(keys) else np.empty(0, np.int64)
    return of[begins].tolist(), [*begins.tolist(), len(keys)]


def _rows(bucket: int, ranges: list[int], round_: int, data: list[bytes]) -> pa.Table:
    size = len(ranges)
    columns = [pa.array([bucket] * size, pa.int64()), pa.array(ranges, pa.int64()), pa.array([round_] * size, pa.int32()), pa.array(data, pa.binary())]
    return pa.table(columns, ["bucket", "range", "round", "data"])


def send(bucket: int, keys: np.ndarray, ranges: int, round_: int) -> pa.Table:
    """Ascending keys as one packed row for each range that has any."""
    full, cuts = _cuts(keys, ranges)
    return _rows(bucket, full, round_, [_pack(keys[a:b], round_) for a, b in zip(cuts, cuts[1:], strict=False)])


def _answer(sent: pa.Table) -> pa.Table:
    """To markers, those that occur again; to windows, one bit for each."""
    round_ = sent["round"][0].as_py()
    if not round_:
        return sent
    arrays = [_unpack(x, round_) for x in sent["data"].to_pylist()]
    keys = np.sort(np.concatenate(arrays))
    repeated = keys[1:][keys[1:] == keys[:-1]]
    found = [contains(repeated, own) for own in arrays]
    data = [_pack(own[own_found], 1) if round_ == 1 else np.packbits(own_found).tobytes() for own, own_found in zip(arrays, found, strict=True)]
    return sent.drop(["data"]).append_column("data", pa.array(data, pa.binary()))


def answer(sent: DataFrame) -> DataFrame:
    return sent.groupBy("range").applyInArrow(_answer, PACKED)


def contains(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def first_two(ordered: np.ndarray) -> np.ndarray:
    """Of ordered keys, where the first two copies of each are. Two are enough to show that it occurs again."""
    stays = np.ones(len(ordered), bool)
    stays[2:] = ordered[2:] != ordered[:-2]
    return stays


def twice_at_most(keys: np.ndarray) -> np.ndarray:
    ordered = np.sort(keys)
    return ordered[first_two(ordered)]


class Bucket:
    """One bucket's windows. Subclasses say what a window and its cheap marker are."""

    def markers(self) -> np.ndarray:
        """A key for each place of a marker: a part that every window has, and its copies have too."""
        raise NotImplementedError

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        """Starts, in order, of the windows that hold one of the repeated markers."""
        raise NotImplementedError

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def result(self, starts: np.ndarray) -> pa.Table:
        """The documents, given where windows start that occur elsewhere too."""
        raise NotImplementedError


def mark_repeats(dealt: DataFrame, total: int, bucket_of: Callable[[pa.Table], Bucket], schema: str, range_bytes: int = 16 << 20) -> DataFrame:
    """Two rounds of keys: markers leave a few candidate windows, whose own hashes decide.

    Windows are named by their place in the bucket from one round to the next. A shuffle may
    hand a bucket's rows over in another order each time, so they are put in the order of their
    texts first; documents of the same text can stand for each other.
    """
    ranges = max(1, -(-total // range_bytes))

    def load(docs: pa.Table) -> Bucket:
        return bucket_of(docs.sort_by("text"))

    def first(docs: pa.Table) -> pa.Table:
        return send(docs["bucket"][0].as_py(), twice_at_most(spread(load(docs).markers())), ranges, 1)

    def second(docs: pa.Table, answers: pa.Table) -> pa.Table:
        number, bucket = docs["bucket"][0].as_py(), load(docs)
        repeated = np.concatenate([_unpack(x, 1) for x in answers["data"].to_pylist()] or [np.empty(0, np.uint64)])
        starts = bucket.candidates(np.unique(gather(repeated)))
        breaks = np.flatnonzero(np.diff(starts, prepend=-2, append=2**62) != 1)
        runs = np.stack([starts[breaks[:-1]], starts[breaks[1:] - 1] + 1], axis=1) if len(starts) else np.empty((0, 2), np.int64)
        own = _rows(number, [-1 - number], 0, [runs.astype("<i8").tobytes()])
        return pa.concat_tables([own, send(number, twice_at_most(bucket.window_hashes(starts)), ranges, 2)])

    def last(docs: pa.Table, answers: pa.Table) -> pa.Table:
        bucket = load(docs)
        data = dict(zip(answers["range"].to_pylist(), answers["data"].to_pylist(), strict=True))
        runs = np.frombuffer(data[-1 - docs["bucket"][0].as_py()], "<i8").reshape(-1, 2)
        starts = np.concatenate([np.arange(a, b) for a, b in runs.tolist()] or [np.empty(0, np.int64)])
        hashes = bucket.window_hashes(starts)
        order = np.argsort(hashes)
        sent = first_two(hashes[order])
        full, cuts = _cuts(hashes[order][sent], ranges)
        bits = [np.unpackbits(np.frombuffer(data[i], np.uint8), count=b - a) for i, a, b in zip(full, cuts, cuts[1:], strict=False)]
        found = np.ones(len(hashes), bool)  # third and later copies are repeats in any case
        found[sent] = np.concatenate(bits) if bits else False
        return bucket.result(np.sort(starts[order[found]]))

    by_bucket = dealt.groupBy("bucket")
    markers = answer(by_bucket.applyInArrow(first, PACKED))
    windows = answer(by_bucket.cogroup(markers.groupBy("bucket")).applyInArrow(second, PACKED))
    return by_bucket.cogroup(windows.groupBy("bucket")).applyInArrow(last, schema)
