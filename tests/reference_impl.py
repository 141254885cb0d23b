"""Plain-Python statements of the profile and segment rules, used to check the Spark jobs.

They follow the written rules item by item with ``decimal`` arithmetic and
no Spark, so a disagreement points at one of the two.
"""

import datetime as dt
import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

IMPORT = set("ABCJKL")


def load(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def valid(r):
    return (r["ver"] == "NEM12" and r["ident"] is not None and r["from_party"] != "CORE"
            and r["to_party"] != "CORE")


def winners(rows):
    best = {}
    for r in rows:
        k = (r["ident"], r["sufx"], r["idate"])
        key = (r["updt"], r["fdte"] or "", -r["source_rank"], -r["read_id"])
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    return [v[1] for v in best.values()]


def decode(r):
    try:
        ilen = int(r["ilen"])
    except (TypeError, ValueError):
        return None
    if ilen <= 0 or 1440 % ilen:
        return None
    n = 1440 // ilen
    parts = (r["ps"] or "").split(",")
    try:
        scale = int(parts[1])
    except (IndexError, ValueError):
        return None
    data = r["data"]
    if data is None or len(data) % n:
        return None
    w = len(data) // n
    if w not in (1, 2, 4, 8):
        return None
    return [Decimal(int.from_bytes(data[i * w:(i + 1) * w], "little")) / (Decimal(10) ** scale)
            for i in range(n)]


def flags(r, n):
    try:
        q, s, e = json.loads(r["qm"]), json.loads(r["si"]), json.loads(r["ei"])
    except (TypeError, ValueError):
        return None
    if not (isinstance(q, list) and isinstance(s, list) and isinstance(e, list)) or not len(q) == len(s) == len(e):
        return None
    out = [None] * n
    for f, a, b in zip(q, s, e):
        for i in range(max(a, 1), min(b, n) + 1):
            out[i - 1] = f
    return out


def resample(values, fl):
    n = len(values)
    if n >= 48:
        if n % 48:
            return None
        k = n // 48
        vs, qs = [], []
        for j in range(48):
            g = fl[j * k:(j + 1) * k]
            vs.append(sum(values[j * k:(j + 1) * k], Decimal(0)))
            qs.append("E" if "E" in g else "S" if "S" in g else "F" if "F" in g else g[0])
        return vs, qs
    if 48 % n:
        return None
    k = 48 // n
    vs, qs = [], []
    for v, f in zip(values, fl):
        part = (v / k).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
        vs.extend([part] * (k - 1) + [v - part * (k - 1)])
        qs.extend([f] * k)
    return vs, qs


def site_day_profiles(tables_dir, start="20230301", end="20240301"):
    rows = [r for r in load(tables_dir, "meter_reads") if valid(r) and start <= r["idate"] < end]
    out = {}
    for r in winners(rows):
        values = decode(r)
        if values is None:
            continue
        fl = flags(r, len(values))
        if fl is None or any(f is None for f in fl):
            continue
        res = resample(values, fl)
        if res is None:
            continue
        vs, qs = res
        day = dt.datetime.strptime(r["idate"], "%Y%m%d").date()
        out[(r["ident"], r["sufx"], day)] = {"uom": r["uom"], "values": vs, "flags": qs,
                                             "total": sum(vs, Decimal(0)), "updt": r["updt"]}
    return out


def segment_avg_excluding(tables_dir, profiles, now=dt.date(2024, 3, 15)):
    utilities = {u["identifier"]: u for u in load(tables_dir, "utilities")}
    by_id = {u["id"]: u for u in utilities.values()}
    mapping = {}
    for reg in load(tables_dir, "meter_registers"):
        u = by_id.get(reg["utility_id"])
        if u and reg["stream_mapping"]:
            k = (u["identifier"], reg["suffix_id"])
            mapping[k] = max(mapping.get(k, ""), reg["stream_mapping"])
    periods = defaultdict(list)
    for d in load(tables_dir, "utility_details"):
        u = by_id.get(d["utility_id"])
        if u and d["utility_classification"] in ("GENERATR", "EPROFILE"):
            periods[u["identifier"]].append((d["start_date"], d["end_date"] or now))
    excluded = {site for (site, _, day) in profiles for a, b in periods.get(site, []) if a <= day <= b}
    groups = defaultdict(list)
    for (site, sufx, day), p in profiles.items():
        if site in excluded or site not in utilities:
            continue
        if not (sufx == "" or sufx[:1] in ("E", "B")):
            continue
        u = utilities[site]
        res_bus = (u["cust_class_code"] or "RESIDENTIAL")[:3]
        stream = mapping.get((site, sufx)) or ("SOLAR" if sufx[:1] in IMPORT else "UNKNOWN")
        groups[(u["jurisdiction_name"], res_bus, stream, day)].append(p)
    out = {}
    for key, ps in groups.items():
        values, counts = [], []
        for i in range(48):
            contrib = [Decimal(0) if (p["flags"][i] or "").startswith("E") else p["values"][i] for p in ps]
            values.append((sum(contrib, Decimal(0)) / len(ps)).quantize(Decimal("1e-6"), rounding=ROUND_HALF_UP))
            counts.append(sum(1 for p in ps if not (p["flags"][i] or "").startswith("E")))
        out[key] = (values, counts)
    return out
