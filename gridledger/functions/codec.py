"""Column expressions that unpack meter-data items.

A meter-data item holds one day of one channel: ``1440 / ilen`` unsigned
little-endian integers of equal width packed in ``data``, a decimal scale in
the second field of ``ps``, and run-length quality ranges in the JSON arrays
``qm`` (flag), ``si`` and ``ei`` (first and last interval, 1-based,
inclusive; a later range overrides an earlier one).

Values and flags of an item are decoded together on Arrow batches: numpy reads,
scales and resamples all items of one interval length at once.  The validity
checks are native Spark expressions.  Malformed input yields null rather than an
error, so ANSI mode never aborts a job on one bad item.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEC = T.DecimalType(38, 10)
MINUTES_PER_DAY = 1440
SLOTS = 48
# Byte widths of the packed integers.
WIDTHS = (1, 2, 4, 8)


def decimal_sum(values, scale: int, field: str | None = None) -> Column:
    """Exact sum of an array of decimals at ``scale`` (``field`` picks a struct field).

    Operands are held at precision 36 so that each addition fits in 38 digits
    without Spark reducing the scale.
    """
    t = f"decimal(36,{scale})"
    pick = (lambda e: e[field]) if field else (lambda e: e)
    return F.aggregate(values, F.lit(0).cast(t), lambda a, e: (a + pick(e).cast(t)).cast(t))


def interval_count(ilen: Column) -> Column:
    """``1440 / ilen`` when ``ilen`` is a positive integer dividing a day, else null."""
    m = ilen.try_cast("int")
    return F.when((m > 0) & (F.lit(MINUTES_PER_DAY) % m == 0), F.lit(MINUTES_PER_DAY) / m).cast("int")


def decimal_scale(ps: Column) -> Column:
    """Second comma field of ``ps`` as an integer, null when absent or not an integer."""
    return F.try_element_at(F.split(ps, ","), F.lit(2)).try_cast("int")


def byte_width(data: Column, n: Column) -> Column:
    """Width of each packed integer, null unless it is 1, 2, 4 or 8 and fills ``data``."""
    size = F.octet_length(data)
    w = F.when((n > 0) & (size % n == 0), (size / n).cast("int"))
    return F.when(w.isin(*WIDTHS), w)


def item_decoder(half_hours: bool):
    """The Arrow batch function that decodes whole meter-data items: values and quality flags.

    It takes ``data``, the interval count ``n``, the byte ``width``, the decimal
    ``scale`` and the quality ranges ``q`` (flags), ``s`` and ``e`` (first and last
    interval), and gives ``values``, ``flags`` and whether the flags are ``complete``.

    Values are exact at ten digits, halves rounded up; one with more than 20 digits
    before the point is null, and so are the values of an item that does not
    decode.  Each range paints its flag over the ones before it; flags are null when
    the ranges do not parse or differ in number.

    With ``half_hours``, both come on 48 slots.  Finer values are summed.  Coarser
    ones are split into equal parts, the last of which takes the remainder.  A group
    of finer flags gives ``E`` if any flag is exactly that, else ``S``, else ``F``,
    else its first flag.

    Items of one interval length share numpy matrices.  The function is built in a
    closure so that executors receive it by value and need only numpy and pyarrow.
    """
    slots, digits = SLOTS, 10
    dtypes = {1: "<u1", 2: "<u2", 4: "<u4", 8: "<u8"}
    widest = np.uint64(2**64 - 1)

    def exact_values(raw: list[int], scale: int) -> list[int | None]:
        """Any scale and size, in plain integers of 10 ** -10."""
        scale = max(-40, min(scale, 60))
        shift = 10 ** abs(digits - scale)
        ints = [v * shift if scale <= digits else (2 * v + shift) // (2 * shift) for v in raw]
        ints = [v if v < 10 ** 30 else None for v in ints]
        if not half_hours or len(ints) == slots:
            return ints
        if len(ints) > slots:
            groups = [ints[i:i + len(ints) // slots] for i in range(0, len(ints), len(ints) // slots)]
            return [None if None in g else sum(g) for g in groups]
        parts = slots // len(ints)
        shares = [(None if v is None else (2 * v + parts) // (2 * parts), v) for v in ints]
        return [share if share is None or i < parts - 1 else v - share * (parts - 1) for share, v in shares for i in range(parts)]

    def decimals(raw: np.ndarray, power: np.ndarray, exact: dict[int, int | None]) -> pa.Array:
        """``raw * power`` as 128-bit decimals, from three parts of ``raw`` that can't overflow; ``exact`` replaces some."""
        low, middle, high = (((raw >> np.uint64(shift)) & np.uint64((1 << 22) - 1)) * power for shift in (0, 22, 44))
        words = np.empty((len(raw), 2), np.uint64)
        words[:, 1] = (middle >> np.uint64(42)) + (high >> np.uint64(20))
        for part in (middle << np.uint64(22), high << np.uint64(44)):
            low = low + part
            words[:, 1] += low < part
        words[:, 0] = low
        valid = np.ones(len(raw), bool)
        for at, value in exact.items():
            valid[at] = value is not None
            words[at] = (value & 2**64 - 1, value >> 64 & 2**64 - 1) if value is not None else 0
        bits = pa.py_buffer(np.packbits(valid, bitorder="little").tobytes()) if exact else None
        return pa.Array.from_buffers(pa.decimal128(38, digits), len(raw), [bits, pa.py_buffer(words.tobytes())])

    def lists(values: pa.Array, sizes: np.ndarray, valid: np.ndarray) -> pa.Array:
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array(~valid))

    def decode(data: pa.Array, n: pa.Array, width: pa.Array, scale: pa.Array, q: pa.Array, s: pa.Array, e: pa.Array) -> pa.Array:
        payloads, count = data.to_pylist(), n.fill_null(0).to_numpy()
        width, scales = width.fill_null(0).to_numpy(), scale.fill_null(0).to_numpy().astype(np.int64)
        usable = count > 0
        if half_hours:
            usable &= np.where(count >= slots, count % slots, slots % np.maximum(count, 1)) == 0
        filled = usable & (width > 0) & scale.is_valid().to_numpy(zero_copy_only=False)
        sizes = np.where(filled, slots if half_hours else count, 0)
        starts = np.cumsum(sizes) - sizes
        raw, power, exact = np.zeros(int(sizes.sum()), np.uint64), np.zeros(int(sizes.sum()), np.uint64), {}
        for size, w in set(zip(count[filled].tolist(), width[filled].tolist())):
            own = np.flatnonzero(filled & (count == size) & (width == w))
            ints = np.frombuffer(b"".join(payloads[i] for i in own), dtypes[w]).reshape(-1, size).astype(np.uint64)
            parts, group = (max(1, slots // size), max(1, size // slots)) if half_hours else (1, 1)
            usual = (scales[own] >= 0) & (scales[own] <= digits) & (ints.max(axis=1) <= widest // np.uint64(group))
            factor = 10 ** np.where(usual, digits - scales[own], 0)
            usual &= factor % parts == 0
            for row in np.flatnonzero(~usual):
                exact.update(enumerate(exact_values(ints[row].tolist(), int(scales[own[row]])), int(starts[own[row]])))
            if half_hours:
                ints = np.repeat(ints, parts, axis=1).reshape(len(own), slots, group).sum(axis=2, dtype=np.uint64)
            places = starts[own][:, None] + np.arange(ints.shape[1])
            raw[places], power[places] = ints, (factor // parts).astype(np.uint64)[:, None]
        values = lists(decimals(raw, power, exact), sizes, filled)

        palette = {"E": 0, "S": 1, "F": 2}
        sizes = np.where(usable, count, 0)
        starts = np.cumsum(sizes) - sizes
        codes = np.full(int(sizes.sum()), -1, np.int32)
        ranges = np.stack([part.value_lengths().fill_null(-1).to_numpy() for part in (q, s, e)])
        parsed = usable & (ranges[0] >= 0) & (ranges == ranges[0]).all(axis=0)
        names, firsts, lasts = (part.filter(pa.array(parsed)).flatten() for part in (q, s, e))
        names = names.dictionary_encode()
        numbers = np.array([palette.setdefault(name, len(palette)) for name in names.dictionary.to_pylist()] + [-1], np.int32)
        item = np.repeat(np.flatnonzero(parsed), ranges[0][parsed])
        known = firsts.is_valid().to_numpy(False) & lasts.is_valid().to_numpy(False)
        first = np.maximum(firsts.fill_null(1).to_numpy().astype(np.int64), 1) - 1
        length = np.where(known, np.maximum(np.minimum(lasts.fill_null(0).to_numpy(), count[item]) - first, 0), 0)
        # Where ranges overlap, numpy keeps what is assigned last.
        places = np.repeat(starts[item] + first - np.cumsum(length) + length, length) + np.arange(int(length.sum()))
        codes[places] = np.repeat(numbers[names.indices.fill_null(-1).to_numpy()], length)
        complete = parsed.copy()
        complete[np.repeat(np.arange(len(count)), sizes)[codes < 0]] = False
        if half_hours:
            result = np.full((len(count), slots), -1, np.int32)
            for size in set(count[complete].tolist()):
                own = np.flatnonzero(complete & (count == size))
                flags = codes[starts[own][:, None] + np.arange(size)]
                flags = np.repeat(flags, max(1, slots // size), axis=1).reshape(len(own), slots, -1)
                result[own] = flags[:, :, 0]
                for code in (2, 1, 0):
                    result[own] = np.where((flags == code).any(axis=2), code, result[own])
            codes, sizes, parsed = result[complete].ravel(), np.where(complete, slots, 0), complete
        flags = pa.array(list(palette), pa.string()).take(pa.array(codes, mask=codes < 0))
        return pa.StructArray.from_arrays([values, lists(flags, sizes, parsed), pa.array(complete)], ["values", "flags", "complete"])

    return decode


def quality_ranges(qm: Column, si: Column, ei: Column) -> list[Column]:
    """The flags, first and last intervals of an item's quality ranges as arrays."""
    return [F.from_json(qm, T.ArrayType(T.StringType())), *(F.from_json(c, T.ArrayType(T.IntegerType())) for c in (si, ei))]


def decode_item(data: Column, n: Column, width: Column, scale: Column, qm: Column, si: Column, ei: Column,
                half_hours: bool = False) -> Column:
    """Column form of :func:`item_decoder`: a struct of ``values``, ``flags`` and ``complete``.

    The UDF is declared at each use (declaring one needs an active session), so it
    never outlives the session it was made for.
    """
    returns = f"struct<values:array<{DEC.simpleString()}>,flags:array<string>,complete:boolean>"
    return F.arrow_udf(item_decoder(half_hours), returns)(data, n, width, scale, *quality_ranges(qm, si, ei))


def resample_ok(n: Column) -> Column:
    """True when ``n`` intervals map onto 48 slots by an integer ratio."""
    return n.isNotNull() & (((n >= SLOTS) & (n % SLOTS == 0)) | ((n < SLOTS) & (SLOTS % n == 0)))


def direction(di: Column, sufx: Column) -> Column:
    """Stated direction, else ``I`` for import channels (first letter A, B, C, J, K, L), else ``E``."""
    return F.coalesce(di, F.when(F.substr(sufx, F.lit(1), F.lit(1)).isin(*IMPORT_LETTERS), "I"),
                      F.lit("E"))


# First letters of channel suffixes that carry energy flowing into the grid
# (solar and other generation).
IMPORT_LETTERS = ("A", "B", "C", "J", "K", "L")
