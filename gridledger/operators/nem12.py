"""NEM12 estimate files built from gap rows.

Gap rows (one per register-day and band, see
:func:`gridledger.operators.estimates.missing_periods`) are validated per
site, folded into one 48-slot day vector per reading, rendered as ``200`` and
``300`` lines and assembled into one file per site with a ``100`` header and
a ``900`` trailer.  Each site range also gets an outcome row for the control
ledger.

Layout of the file, one line per record, CRLF line ends::

    100,NEM12,<yyyyMMddHHmm>,<from party>,<to party>
    200,<nmi>,<channels>,<register>,<suffix>,<suffix>,<serial>,<unit>,30,
    300,<yyyyMMdd>,<48 values with 6 decimals>,AB,,,<update stamp>,
    900

Scale notes.  A reading groups the few band rows of one register-day, and a
file groups the readings of one site range (at most days x registers), so
no group grows with the number of sites.  File contents stay a DataFrame
column; writing them is one parallel text write.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.codec import SLOTS
from gridledger.operators.reads import materialize

READING_KEY = ("nmi", "read_date", "suffix_id", "serial", "register_id", "unit_of_measure")
INTERVAL_LENGTH = "30"
QUALITY_METHOD = "AB"
# Days subtracted from the run clock for the update stamp, so that any
# real meter read supersedes a generated one.
UPDATE_STAMP_AGE_DAYS = 36525
CRLF = "\r\n"
VALUE_TYPE = "decimal(38,12)"


def validation_reason():
    """First check a gap row fails: register id, then suffix (1-2 characters), then unit."""
    return (F.when(F.coalesce(F.length("register_id"), F.lit(0)) < 1, "Invalid register id defined")
            .when(~F.coalesce(F.length("suffix_id").between(1, 2), F.lit(False)), "Invalid suffix defined")
            .when(F.coalesce(F.length("unit_of_measure"), F.lit(0)) < 1, "Invalid unit of measure defined"))


def clean_scalar(scalar):
    """A null, zero or negative scalar becomes 1."""
    return F.when(scalar > 0, scalar).otherwise(F.lit(1).cast("decimal(12,6)"))


def round_significant(x, digits: int = 6, top: int = 20, bottom: int = -12):
    """Round to ``digits`` significant digits, half-even.

    ``bround`` needs a constant scale, so the magnitude ``e`` (``10**e <= |x|
    < 10**(e+1)``) is found by a binary search over ``bottom..top`` and each
    leaf rounds at its own constant scale: about five comparisons per value
    instead of one per power of ten.  Values below ``10**bottom`` (zero
    included) are kept; values of ``10**top`` and more round at ``top``.
    """
    a = F.abs(x)

    def power(e):
        return F.lit(f"{Decimal(10) ** e:f}").cast("decimal(38,12)")

    def search(lo, hi):
        # Here 10**lo <= |x| and, unless hi == top, |x| < 10**(hi+1).
        if lo == hi:
            return F.bround(x, digits - 1 - lo).cast("decimal(38,12)")
        mid = (lo + hi + 1) // 2
        return F.when(a >= power(mid), search(mid, hi)).otherwise(search(lo, mid - 1))

    return F.when(a < power(bottom), x.cast("decimal(38,12)")).otherwise(search(bottom, top))


def band_folder(with_values: bool):
    """The Arrow batch function that folds the rows of each reading into its day vector.

    It gives the vector's exact ``total`` and, for the file, its values as ``printed``: six
    decimals, halves to even, joined by commas; ``with_values`` adds the vector as ``values``.  Rows hold ``scalar``, ``start_row``, ``end_row`` and ``slot_values``.  Every slot
    is computed once, from the last band that covers it, in whole units of
    ``10**-12``; products that 64 bits can't hold are computed in plain integers.

    The function is built in a closure so that executors receive it by value and
    need only numpy and pyarrow.
    """
    slots, digits, kept, most = SLOTS, 12, 6, 4e18
    powers = 10 ** np.arange(19, dtype=np.int64)

    def units(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The low 64 bits of decimals as whole numbers, and which of them are all of the value."""
        words = np.frombuffer(values.buffers()[1], np.int64).reshape(-1, 2)[values.offset:values.offset + len(values)]
        return words[:, 0], words[:, 1] == words[:, 0] >> 63

    def rounded(size, unit):
        """Whole numbers rounded half-even to a multiple of ``unit``."""
        whole, rest = size // unit, size % unit
        return (whole + ((2 * rest > unit) | ((2 * rest == unit) & (whole % 2 == 1)))) * unit

    def exact(value, scale: int, scalar, banded: bool) -> int:
        product = int(value.scaleb(scale)) * (int(scalar.scaleb(kept)) if banded else 10 ** kept)
        size, unit = abs(product), 10 ** max(0, scale + kept - digits)
        size = (2 * size + unit) // (2 * unit)
        size = int(rounded(size, 10 ** max(0, len(str(size)) - kept))) if banded else size
        return size if product >= 0 else -size

    def fold(rows: pa.Array) -> pa.Array:
        row, counts = rows.flatten(), rows.value_lengths().to_numpy()
        firsts = np.cumsum(counts) - counts
        scalars, profiles = row.field("scalar"), row.field("slot_values").flatten()
        start, end = (row.field(name).fill_null(0).to_numpy() for name in ("start_row", "end_row"))
        bounded = row.field("start_row").is_valid().to_numpy(False) & row.field("end_row").is_valid().to_numpy(False)
        slot = np.arange(slots)
        chosen, banded = np.repeat(firsts[:, None], slots, axis=1), np.zeros((len(rows), slots), bool)
        for k in range(counts.max(initial=0)):
            own = np.flatnonzero(counts > k)
            own = own[bounded[firsts[own] + k]]
            at = firsts[own] + k
            covered = (start[at][:, None] <= slot) & (slot < end[at][:, None])
            chosen[own] = np.where(covered, at[:, None], chosen[own])
            banded[own] |= covered
        chosen, banded, source = chosen.ravel(), banded.ravel(), (chosen * slots + slot).ravel()

        scale = profiles.type.scale
        (value, value_fits), (scalar, scalar_fits) = units(profiles), units(scalars)
        value, factor = value[source], np.where(banded, scalar[chosen], 10 ** kept)
        usual = value_fits[source] & (scalar_fits[chosen] | ~banded) & (np.abs(value.astype(float) * factor) < most)
        usual &= scale + kept == digits
        product = np.where(usual, value, 0) * np.where(usual, factor, 0)
        size = np.abs(product)
        unit = powers[np.maximum(np.searchsorted(powers, size, "right") - kept, 0)]
        size = np.where(banded, rounded(size, unit), size)
        words = np.empty((len(size), 2), np.int64)
        words[:, 0] = np.where(product < 0, -size, size)
        words[:, 1] = words[:, 0] >> 63
        valid = profiles.is_valid().to_numpy(False)[source]
        for i in np.flatnonzero(~usual & valid):
            number = exact(profiles[source[i]].as_py(), scale, scalars[chosen[i]].as_py(), banded[i])
            words[i] = np.frombuffer(number.to_bytes(16, "little", signed=True), np.int64)
        bits = pa.py_buffer(np.packbits(valid, bitorder="little").tobytes())
        values = pa.Array.from_buffers(pa.decimal128(38, digits), len(size), [bits, pa.py_buffer(words.tobytes())])
        texts = pc.round(values, 6, "half_to_even").cast(pa.decimal128(38, 6), safe=False).cast(pa.string())
        ends = pa.array(np.arange(len(rows) + 1) * slots, pa.int32())

        known = valid.reshape(-1, slots).all(axis=1)
        small = usual.reshape(-1, slots).all(axis=1) & (size.astype(float).reshape(-1, slots).sum(axis=1) < most)
        sums = np.where(small[:, None], words[:, 0].reshape(-1, slots), 0).sum(axis=1)
        parts, words = words.reshape(-1, slots, 2), np.stack([sums, sums >> 63], axis=1)
        for i in np.flatnonzero(known & ~small):
            total = sum(int.from_bytes(part.tobytes(), "little", signed=True) for part in parts[i])
            words[i] = np.frombuffer(total.to_bytes(16, "little", signed=True), np.int64)
        bits = pa.py_buffer(np.packbits(known, bitorder="little").tobytes())
        totals = pa.Array.from_buffers(values.type, len(rows), [bits, pa.py_buffer(words.tobytes())])
        day = {"total": totals, "printed": pc.binary_join(pa.ListArray.from_arrays(ends, texts), ",")}
        if with_values:
            day["values"] = pa.ListArray.from_arrays(ends, values)
        return pa.StructArray.from_arrays(list(day.values()), list(day))

    return fold


def fold_readings(gaps: DataFrame, with_values: bool = True) -> DataFrame:
    """One row per reading: the band-scaled day vector, as text and as ``values`` if asked for, and its exact total.

    The base vector is the reading's first row, unscaled.  The reading's rows
    are then applied in order: a row with both bounds writes slots
    ``[start_row, end_row)`` as its own values times its scalar (rounded to
    six significant digits), so a later band overrides an earlier one and
    scales do not compound.  The fold runs once per reading; its result is
    materialised before later steps read it.
    """
    rows = gaps.withColumn("scalar", clean_scalar(F.col("scalar")).cast("decimal(12,6)"))
    g = (rows.groupBy(*READING_KEY, "nmi_range_start")
         .agg(F.array_sort(F.collect_list(F.struct("seq", "scalar", "start_row", "end_row", "slot_values"))).alias("_rows")))
    returns = f"struct<total:{VALUE_TYPE},printed:string{f',values:array<{VALUE_TYPE}>' if with_values else ''}>"
    g = g.select(*READING_KEY, "nmi_range_start", F.element_at("_rows", 1)["seq"].alias("first_seq"),
                 F.arrow_udf(band_folder(with_values), returns)("_rows").alias("_day"))
    return materialize(g, "_day").select("*", "_day.*").drop("_day")


def csv_field(c):
    """Minimal CSV quoting: quote a field holding a separator, quote or line break."""
    needs = c.contains(",") | c.contains('"') | c.contains("\n") | c.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(
        F.coalesce(c, F.lit("")))


def render_lines(readings: DataFrame, configs: DataFrame, now: dt.datetime) -> DataFrame:
    """Add ``lines``, the ``200`` and ``300`` lines of each reading; null unless its exact day total is 0 or more."""
    stamp = (now - dt.timedelta(days=UPDATE_STAMP_AGE_DAYS)).strftime("%Y%m%d%H%M%S")
    r = readings.join(configs, ["nmi", "read_date"], "left")
    line200 = F.concat_ws(",", F.lit("200"), csv_field(F.col("nmi")), csv_field(F.col("config")),
                          csv_field(F.col("register_id")), csv_field(F.col("suffix_id")), csv_field(F.col("suffix_id")),
                          csv_field(F.col("serial")), csv_field(F.col("unit_of_measure")), F.lit(INTERVAL_LENGTH), F.lit(""))
    line300 = F.concat_ws(",", F.lit("300"), F.date_format("read_date", "yyyyMMdd"), F.col("printed"),
                          F.lit(QUALITY_METHOD), F.lit(""), F.lit(""), F.lit(stamp), F.lit(""))
    return r.withColumn("lines", F.when(F.col("total") >= 0, F.concat(line200, F.lit(CRLF), line300)))


def channel_configs(gaps: DataFrame) -> DataFrame:
    """Per site-day, the distinct channels of its gap rows, sorted and concatenated."""
    return gaps.groupBy("nmi", "read_date").agg(F.array_join(F.array_sort(F.collect_set("suffix_id")), "").alias("config"))


def file_name(now: dt.datetime, from_party: str, to_party: str):
    return F.concat(F.lit("nem12#"), F.col("nmi"), F.lit(now.strftime("%Y%m%d%H%M")),
                    F.lit(f"#{from_party}#{to_party}.csv"))


def assemble_files(lines: DataFrame, now: dt.datetime, from_party: str, to_party: str) -> DataFrame:
    """One file per site range: header, reading lines in input order, trailer; with MD5 and length.

    ``negative`` and ``positive`` count the range's readings by the sign of their total.
    A range without any line has a row too, with 0 ``rows_written`` and no file.
    """
    header = f"100,NEM12,{now.strftime('%Y%m%d%H%M')},{from_party},{to_party}"
    body = (lines.groupBy("nmi", "nmi_range_start")
            .agg(F.array_sort(F.collect_list(F.when(F.col("lines").isNotNull(), F.struct("first_seq", "lines")))).alias("_l"),
                 F.count("lines").alias("rows_written"), F.count_if(F.col("total") < 0).alias("negative"),
                 F.count_if(F.col("total") > 0).alias("positive")))
    written = F.col("rows_written") > 0
    content = F.when(written, F.concat(F.lit(header + CRLF), F.array_join(F.col("_l")["lines"], CRLF), F.lit(CRLF + "900" + CRLF)))
    return (body.withColumn("content", content).drop("_l")
            .withColumn("file_name", F.when(written, file_name(now, from_party, to_party)))
            .withColumn("content_md5", F.base64(F.unhex(F.md5(F.encode("content", "UTF-8")))))
            .withColumn("content_length", F.octet_length(F.encode("content", "UTF-8"))))


def nem12_outcomes(sites: DataFrame, gaps: DataFrame, files: DataFrame, run_date, key_prefix: str) -> DataFrame:
    """Per site range: rows counted and written, ``PASS``/``FAIL``, reason and file key.

    A site fails on its first invalid gap row (reason from validation, 0 rows
    written).  Passing sites are annotated ``No missing reads`` (no gap row),
    ``Some days have no profile data`` (a gap row without a segment profile),
    ``Some rows have negative profile data`` (a reading dropped as negative)
    or ``All rows are zero values`` (no positive reading, no other reason).
    A file exists only for a passing site with at least one written reading; its
    name, MD5 and length follow.
    """
    s = sites.select(F.col("identifier").alias("nmi"), F.col("start_inclusive").alias("nmi_range_start"),
                     "end_exclusive")
    counted = gaps.groupBy("nmi", "nmi_range_start").agg(
        F.count(F.lit(1)).alias("rows_counted"), F.count_if(F.col("slot_values").isNull()).alias("without_profile"),
        F.min_by(F.col("_reason"), F.when(F.col("_reason").isNotNull(), F.col("seq"))).alias("fail_reason"))
    d = s.join(counted, ["nmi", "nmi_range_start"], "left").join(files.drop("content"), ["nmi", "nmi_range_start"], "left")
    rows_counted = F.coalesce("rows_counted", F.lit(0))
    failed = F.col("fail_reason").isNotNull()
    reason = (F.when(failed, F.col("fail_reason"))
              .when(rows_counted == 0, "No missing reads")
              .when(F.col("without_profile") > 0, "Some days have no profile data")
              .when(F.coalesce("negative", F.lit(0)) > 0, "Some rows have negative profile data")
              .when(F.coalesce("positive", F.lit(0)) == 0, "All rows are zero values"))
    written = F.when(failed, F.lit(0)).otherwise(F.coalesce("rows_written", F.lit(0)))
    key = F.when(~failed & (written > 0),
                 F.concat(F.lit(f"{key_prefix.rstrip('/')}/{run_date}/"), F.col("file_name")))
    return d.select(F.lit("NEM12").alias("run_type"), F.col("nmi").alias("identifier"),
                    F.col("nmi_range_start").alias("start_inclusive"), "end_exclusive",
                    rows_counted.cast("long").alias("rows_counted"), written.cast("long").alias("rows_written"),
                    F.when(failed, "FAIL").otherwise("PASS").alias("status"), reason.alias("reason"),
                    key.alias("s3_key"), "file_name", "content_md5", "content_length")


def build_files(gaps: DataFrame, sites: DataFrame, now: dt.datetime, run_date, from_party: str = "RETAILER",
                to_party: str = "RETAILER", key_prefix: str = "nem") -> tuple[DataFrame, DataFrame]:
    """Validate, fold, render and assemble: returns (files of passing sites, outcomes of every site range)."""
    g = gaps.withColumnRenamed("start_inclusive", "nmi_range_start").withColumn("_reason", validation_reason())
    failing = g.filter(F.col("_reason").isNotNull()).select("nmi", "nmi_range_start").distinct()
    ok = g.join(failing, ["nmi", "nmi_range_start"], "left_anti")
    readings = fold_readings(ok.filter(F.col("slot_values").isNotNull()), with_values=False)
    lines = render_lines(readings, channel_configs(ok), now)
    files = assemble_files(lines, now, from_party, to_party)
    outcomes = nem12_outcomes(sites, g, files, run_date, key_prefix)
    return files.filter("rows_written > 0").drop("negative", "positive"), outcomes


def write_files(files: DataFrame, out_dir: str) -> None:
    """Write each file's content under ``out_dir`` with its exact name.

    Contents are written in one parallel text write (one folder per file
    name), then each single part file is moved to its name; only file names
    pass through the driver.
    """
    spark = files.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging_nem12"
    trimmed = files.select("file_name", F.regexp_replace("content", r"\r\n$", "").alias("value"))
    (trimmed.repartition("file_name").write.mode("overwrite").option("lineSep", CRLF)
     .partitionBy("file_name").text(staging))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(conf)
    for folder in fs.listStatus(path(staging)):
        name = folder.getPath().getName()
        if not name.startswith("file_name="):
            continue
        target_name = jvm.java.net.URLDecoder.decode(name[len("file_name="):], "UTF-8")
        parts = [s.getPath() for s in fs.listStatus(folder.getPath()) if s.getPath().getName().startswith("part-")]
        target = path(f"{out_dir.rstrip('/')}/{target_name}")
        fs.delete(target, False)
        fs.rename(parts[0], target)
    fs.delete(path(staging), True)
