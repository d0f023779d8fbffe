"""Row-by-row Python model of the jobs, used as the expected result in tests.

Everything here runs on the driver over small tables: it re-states each job's
rules directly (decode the bytes, remove the frame, parse the JSON prefix, walk
the rows in order) without Spark, so that the Spark plans are checked against
an independent, obviously-correct version.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

CLIMATE = "climate_data.temperature_data"
SALES = "csv_data.adv_works"
MISSING = object()
EPOCH = dt.datetime(1970, 1, 1)
CENT = Decimal("0.01")
INT64 = 2**63


def load(root: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{root}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


# ---------------------------------------------------------------------------
# Reads.

def unframe(v: bytes | None):
    if v is None:
        return None, None, None
    if len(v) >= 6 and v[0] == 0:
        raw, shift, pos = 0, 0, 5
        while pos < len(v):
            b = v[pos]
            raw |= (b & 0x7F) << shift
            shift += 7
            pos += 1
            if not b & 0x80:
                n = (raw >> 1) ^ -(raw & 1)
                if n == len(v) - pos:
                    return True, int.from_bytes(v[1:5], "big", signed=True), v[pos:]
                break
    return False, None, v


def utf8(b: bytes | None):
    return None if b is None else b.decode("utf-8", "replace")


def scrub(s: str | None):
    return None if s is None else re.sub(r"[^ -~]", "", s)


def strip_controls(s: str | None):
    return None if s is None else re.sub(r"[\x00-\x1f\x7f]", "", s)


def clean_text(v):
    body = unframe(v)[2]
    return None if body is None else utf8(bytes(b for b in body if b > 0x1F and b != 0x7F))


def scrub_text(v):
    return scrub(utf8(v))


_DECODER = json.JSONDecoder()


def parse(text):
    """(state, object): tombstone, empty, malformed or object (text after the object ignored)."""
    if text is None:
        return "tombstone", None
    s = text.lstrip(" \t\n\r")
    if s.strip(" ") == "":
        return "empty", None
    try:
        obj, _ = _DECODER.raw_decode(s)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    return "object", obj


def strict(text):
    """The value when ``text`` is exactly one JSON value (white space around allowed)."""
    if text is None:
        return MISSING
    try:
        return json.loads(text)
    except ValueError:
        return MISSING


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict) or p not in obj:
            return MISSING
        obj = obj[p]
    return obj


def java_double(x: float) -> str:
    if x != x:
        return "NaN"
    if x in (math.inf, -math.inf):
        return "Infinity" if x > 0 else "-Infinity"
    if x == int(x) and abs(x) < 1e7:
        return f"{x:.1f}"
    r = repr(x)
    if "e" in r:
        mant, exp = r.split("e")
        if "." not in mant:
            mant += ".0"
        return f"{mant}E{int(exp)}"
    return r


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool))


def text(v):
    if isinstance(v, str):
        return v
    if is_int(v):
        return str(v) if abs(v) < 10**38 else java_double(float(v))
    if isinstance(v, float):
        return java_double(v)
    return None


def string(v):
    return v if isinstance(v, str) else None


def number(v):
    return float(v) if is_num(v) else None


def integer(v):
    return v if is_int(v) and -INT64 <= v < INT64 else None


def integer_or_text(v):
    if is_int(v):
        return integer(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -INT64 <= n < INT64 else None
    return None


DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def numeric(v):
    if is_num(v):
        return float(v)
    if isinstance(v, str) and DECIMAL_TEXT.fullmatch(v):
        return float(v)
    return None


def usable(a):
    return a if a is not None and not math.isnan(a) and a > -999 else None


def money(v):
    if not is_num(v):
        return None
    return Decimal(repr(v) if isinstance(v, float) else v).quantize(CENT, ROUND_HALF_UP)


ISO_ZONE = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)")


def wall_ms(obj):
    d = get(obj, "wallTime", "$date")
    if is_int(d):
        return d
    if isinstance(d, float):
        return math.floor(d)
    if isinstance(d, str) and ISO_ZONE.fullmatch(d):
        ts = dt.datetime.fromisoformat(d.replace("z", "Z"))
        return (ts.astimezone(dt.timezone.utc).replace(tzinfo=None) - EPOCH) // dt.timedelta(milliseconds=1)
    n = get(d, "$numberLong")
    if isinstance(n, str) and re.fullmatch(r"[+-]?[0-9]+", n):
        return int(n)
    return None


def day_of(t):
    return (EPOCH + dt.timedelta(seconds=t)).date()


def ts_of(t):
    return EPOCH + dt.timedelta(seconds=t)


def ms_of(ts: dt.datetime):
    return (ts - EPOCH) // dt.timedelta(milliseconds=1)


def recid(r):
    return (r["topic"], r["partition"], r["offset"])


def distinct_records(rows):
    seen, out = set(), []
    for r in rows:
        if recid(r) not in seen:
            seen.add(recid(r))
            out.append(r)
    return out


def events(rows, read="clean"):
    """(record, state, obj) per record."""
    out = []
    for r in rows:
        t = clean_text(r["value"]) if read == "clean" else scrub_text(r["value"])
        state, obj = parse(t)
        out.append((r, state, obj))
    return out


def token(obj):
    return text(get(obj, "_id", "_data")) if obj is not None else None


def first_copies(items, tok):
    """Keeps one item per token (smallest partition, offset), items without token per record."""
    best = {}
    for it in items:
        r = it[0]
        k = ("t", tok(it)) if tok(it) is not None else ("r", recid(r))
        cur = best.get(k)
        if cur is None or (r["partition"], r["offset"], r["topic"]) < (cur[0]["partition"], cur[0]["offset"], cur[0]["topic"]):
            best[k] = it
    return list(best.values())


# ---------------------------------------------------------------------------
# Jobs.

def climate_readings(root):
    out = []
    for r, state, obj in events([r for r in load(root, "topic_records") if r["topic"] == CLIMATE], "scrub"):
        d = get(obj, "fullDocument") if obj else MISSING
        out.append((text(get(d, "_id", "$oid")), text(get(d, "lat")), text(get(d, "lon")), text(get(d, "z")),
                    text(get(d, "time")), text(get(d, "anom"))))
    return out


def _desc_key(t, i, p, o):
    # descending, nulls last
    return (t is None, -(t or 0), i is None, -(i or 0), -p, -o)


def latest_sales(root, n=100):
    rows = []
    for r, state, obj in events([r for r in load(root, "topic_records") if r["topic"] == SALES], "scrub"):
        ct = get(obj, "clusterTime", "$timestamp") if obj else MISSING
        d = get(obj, "fullDocument") if obj else MISSING
        t, i = integer_or_text(get(ct, "t")), integer_or_text(get(ct, "i"))
        rows.append((_desc_key(t, i, r["partition"], r["offset"]),
                     (text(get(d, "_id", "$oid")), text(get(d, "product")), number(get(d, "sales")))))
    rows.sort(key=lambda x: x[0])
    return [(k + 1, *v) for k, (_, v) in enumerate(rows[:n])]


def sales_summary(root, grand=False):
    groups = defaultdict(list)
    for r, state, obj in events([r for r in load(root, "topic_records") if r["topic"] == SALES], "scrub"):
        d = get(obj, "fullDocument") if obj else MISSING
        if text(get(d, "_id", "$oid")) is None:
            continue
        key = () if grand else (text(get(d, "product")),)
        groups[key].append(get(d, "sales"))
    if grand and not groups:
        groups[()] = []
    out = []
    for key, vals in groups.items():
        nums = [number(v) for v in vals if number(v) is not None]
        cents = [money(v) for v in vals if money(v) is not None]
        total = sum(cents, Decimal("0.00")) if cents else None
        out.append((*key, len(vals), total, float(total) / len(cents) if cents else None,
                    min(nums) if nums else None, max(nums) if nums else None))
    return out


def orders(root):
    items = []
    for r, state, obj in events([r for r in load(root, "topic_records") if r["topic"] == SALES]):
        if obj is None or get(obj, "operationType") != "insert":
            continue
        t = integer(get(obj, "clusterTime", "$timestamp", "t"))
        if t is None:
            continue
        items.append((r, obj, t))
    return first_copies(items, lambda it: token(it[1]))


def total_order_count(root):
    return [(len(orders(root)),)]


def order_count_series(root):
    c = Counter(day_of(t) for _, _, t in orders(root))
    if not c:
        return []
    lo, hi = min(c), max(c)
    out, d, k = [], lo, 1
    while d <= hi:
        out.append((k, f"Label {k}", d, c.get(d, 0)))
        d += dt.timedelta(days=1)
        k += 1
    return out


def events_by_cluster_time(root):
    per = defaultdict(list)
    for r, state, obj in events(load(root, "topic_records")):
        ct = get(obj, "clusterTime", "$timestamp") if obj else MISSING
        t, i = integer_or_text(get(ct, "t")), integer_or_text(get(ct, "i"))
        per[r["topic"]].append((_desc_key(t, i, r["partition"], r["offset"]), (r["partition"], r["offset"], t, i)))
    out = []
    for topic, rows in per.items():
        rows.sort(key=lambda x: x[0])
        out += [(topic, k + 1, *v) for k, (_, v) in enumerate(rows)]
    return out


def unframe_records(root):
    out = []
    for r in load(root, "topic_records"):
        f, sid, body = unframe(r["value"])
        out.append((r["topic"], r["partition"], r["offset"], sid, body))
    return out


def quarantine_records(root):
    out = []
    for r, state, obj in events(load(root, "topic_records")):
        status = state
        if state == "object":
            bad = any(get(obj, m) is not MISSING and get(obj, m) is not None and not isinstance(get(obj, m), dict)
                      for m in ("_id", "clusterTime", "wallTime", "fullDocument", "ns", "documentKey"))
            s = get(obj, "fullDocument", "sales")
            if r["topic"] == SALES and s is not MISSING and s is not None and not is_num(s):
                bad = True
            if bad:
                status = "malformed"
            elif get(obj, "fullDocument") in (MISSING, None):
                status = "no_document"
            else:
                status = "ok"
        out.append((r["topic"], r["partition"], r["offset"], status, r["value"]))
    return out


def offset_audit(root):
    per = defaultdict(list)
    for r in load(root, "topic_records"):
        per[(r["topic"], r["partition"])].append(r)
    out = []
    for (topic, p), rows in per.items():
        offs = {r["offset"] for r in rows}
        mn, mx = min(offs), max(offs)
        out.append((topic, p, len(rows), len(offs), mn, mx, mx - mn + 1 - len(offs), len(rows) - len(offs),
                    sum(r["value"] is None for r in rows), min(r["timestamp"] for r in rows),
                    max(r["timestamp"] for r in rows)))
    return out


def exact_duplicate_records(root):
    per = defaultdict(list)
    for r in load(root, "topic_records"):
        per[recid(r)].append((r["key"], r["value"], r["timestamp"], r["timestampType"]))
    return [(*k, len(v), len(set(v)) == 1) for k, v in per.items() if len(v) > 1]


def record_size_histogram(root):
    per = defaultdict(list)
    for r in distinct_records(load(root, "topic_records")):
        size = None if r["value"] is None else len(r["value"])
        b = None if size is None else (0 if size == 0 else 1 << (size.bit_length() - 1))
        per[(r["topic"], b)].append(size)
    return [(t, b, len(s), sum(x or 0 for x in s), None if b is None else max(s)) for (t, b), s in per.items()]


def topic_throughput_hourly(root):
    per = defaultdict(list)
    for r in distinct_records(load(root, "topic_records")):
        per[(r["topic"], r["timestamp"].replace(minute=0, second=0, microsecond=0))].append(r)
    return [(t, h, len(rs), sum(len(r["value"]) for r in rs if r["value"] is not None),
             len({r["key"] for r in rs if r["key"] is not None}), sum(r["value"] is None for r in rs),
             len({r["partition"] for r in rs})) for (t, h), rs in per.items()]


def compacted_topic_view(root):
    best = {}
    for r in load(root, "topic_records"):
        if r["key"] is None:
            continue
        k = (r["topic"], r["partition"], r["key"])
        if k not in best or r["offset"] > best[k]["offset"]:
            best[k] = r
    return [(r["topic"], r["partition"], r["key"], r["offset"], r["value"], r["timestamp"])
            for r in best.values() if r["value"] is not None]


def key_mismatch_records(root):
    out = []
    for r, state, obj in events(distinct_records(load(root, "topic_records"))):
        vid = text(get(obj, "documentKey", "_id", "$oid")) if obj else None
        if vid is None:
            continue
        ks, kobj = parse(utf8(r["key"]))
        kid = text(get(kobj, "_id", "$oid")) if kobj else None
        if kid is None or kid != vid:
            out.append((*recid(r), kid, vid))
    return out


def _latest_commits(commits):
    best = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        if k not in best or (c["commit_ts"], c["committed_offset"]) > best[k]:
            best[k] = (c["commit_ts"], c["committed_offset"])
    return best


def consumer_lag(root):
    ends = defaultdict(lambda: -1)
    for r in load(root, "topic_records"):
        ends[(r["topic"], r["partition"])] = max(ends[(r["topic"], r["partition"])], r["offset"])
    out = []
    for (g, t, p), (ts, off) in _latest_commits(load(root, "consumer_offsets")).items():
        end = ends[(t, p)] + 1 if (t, p) in ends else 0
        out.append((g, t, p, off, ts, end, end - off))
    return out


def commit_rewinds(root):
    per = defaultdict(set)
    for c in load(root, "consumer_offsets"):
        per[(c["group_id"], c["topic"], c["partition"])].add((c["commit_ts"], c["committed_offset"]))
    out = []
    for k, cs in per.items():
        cs = sorted(cs)
        for a, b in zip(cs, cs[1:]):
            if b[1] < a[1]:
                out.append((*k, b[0], b[1], a[1], a[1] - b[1]))
    return out


def incremental_read_from_commits(root, group="archive-sink"):
    starts = {(t, p): off for (g, t, p), (ts, off) in _latest_commits(load(root, "consumer_offsets")).items() if g == group}
    return [(r["key"], r["value"], r["topic"], r["partition"], r["offset"], r["timestamp"], r["timestampType"])
            for r in load(root, "topic_records")
            if (r["topic"], r["partition"]) not in starts or r["offset"] >= starts[(r["topic"], r["partition"])]]


def schema_usage_report(root):
    reg = {r["schema_id"]: r for r in load(root, "registry_schemas")}
    c = Counter((r["topic"], unframe(r["value"])[1]) for r in load(root, "topic_records"))
    out = []
    for (t, sid), n in c.items():
        m = reg.get(sid)
        out.append((t, sid, n, m is not None, m and m["subject"], m and m["version"], m and m["is_deleted"],
                    None if m is None else m["subject"] == t + "-value"))
    return out


def operation_mix(root):
    per = defaultdict(list)
    for r, state, obj in events(distinct_records(load(root, "topic_records"))):
        if obj is None:
            op = "unparsed"
        else:
            op = text(get(obj, "operationType"))
            op = "missing" if op is None else op
        tok = token(obj)
        per[(r["topic"], r["timestamp"].date(), op)].append(("t", tok) if tok is not None else ("r", recid(r)))
    return [(*k, len(v), len(set(v))) for k, v in per.items()]


FIELDS = {CLIMATE: ("_id", "lat", "lon", "z", "time", "anom"),
          SALES: ("_id", "product", "qty", "sales", "order_date", "notes")}


def field_null_profile(root):
    c = Counter()
    for r, state, obj in events(distinct_records(load(root, "topic_records"))):
        d = get(obj, "fullDocument") if obj else MISSING
        if not isinstance(d, dict) or r["topic"] not in FIELDS:
            continue
        for f in FIELDS[r["topic"]]:
            v = d.get(f, MISSING)
            kind = ("missing" if v is MISSING or v is None else "text" if isinstance(v, str)
                    else "number" if is_num(v) else "other")
            c[(r["topic"], f, "events")] += 1
            c[(r["topic"], f, kind)] += 1
    keys = {(t, f) for t, f, _ in c}
    return [(t, f, c[(t, f, "events")], c[(t, f, "missing")], c[(t, f, "text")], c[(t, f, "number")],
             c[(t, f, "other")]) for t, f in keys]


def _delays(root):
    out = []
    for r, state, obj in events(distinct_records(load(root, "topic_records"))):
        out.append((r, obj, wall_ms(obj) if obj else None, token(obj)))
    return out


def late_arrival_report(root):
    rows = _delays(root)
    first = {}
    for r, obj, w, tok in rows:
        if tok is not None:
            k = (r["topic"], r["partition"], tok)
            first[k] = min(first.get(k, r["offset"]), r["offset"])
    per = defaultdict(list)
    for r, obj, w, tok in rows:
        if w is None:
            continue
        delay = ms_of(r["timestamp"]) - w
        red = tok is not None and r["offset"] > first[(r["topic"], r["partition"], tok)]
        per[(r["topic"], (EPOCH + dt.timedelta(milliseconds=w)).date())].append((delay, red))
    return [(*k, len(v), sum(d > 3_600_000 for d, _ in v), max(d for d, _ in v), sum(x for _, x in v))
            for k, v in per.items()]


def latency_groups(root):
    per = defaultdict(list)
    for r, obj, w, tok in _delays(root):
        if w is not None:
            per[(r["topic"], r["timestamp"].date())].append(ms_of(r["timestamp"]) - w)
    return per


def dedup_redelivered_events(root):
    per = defaultdict(list)
    for r, state, obj in events(distinct_records(load(root, "topic_records"))):
        tok = token(obj)
        if tok is not None:
            per[(r["topic"], tok)].append(r)
    out = []
    for (t, tok), rs in per.items():
        f = min(rs, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        out.append((t, tok, f["partition"], f["offset"], f["timestamp"], len(rs), max(r["timestamp"] for r in rs)))
    return out


def doc_events(root, need_t=True, need_op=False, topic=None):
    items = []
    for r, state, obj in events(load(root, "topic_records")):
        if obj is None or (topic and r["topic"] != topic):
            continue
        coll, doc = text(get(obj, "ns", "coll")), text(get(obj, "documentKey", "_id", "$oid"))
        t = integer_or_text(get(obj, "clusterTime", "$timestamp", "t"))
        op = text(get(obj, "operationType"))
        if coll is None or doc is None or (need_t and t is None) or (need_op and op is None):
            continue
        items.append((r, obj, coll, doc, t, op))
    return first_copies(items, lambda it: token(it[1]))


def daily_active_documents(root):
    per = defaultdict(list)
    for r, obj, coll, doc, t, op in doc_events(root):
        per[(coll, day_of(t))].append(doc)
    return [(*k, len(set(v)), len(v)) for k, v in per.items()]


def top_changed_documents(root, n=20):
    c = Counter((coll, doc) for r, obj, coll, doc, t, op in doc_events(root, need_t=False))
    per = defaultdict(list)
    for (coll, doc), k in c.items():
        per[coll].append((doc, k))
    out = []
    for coll, docs in per.items():
        total = sum(k for _, k in docs)
        docs.sort(key=lambda x: (-x[1], x[0]))
        out += [(coll, i + 1, d, k, k / total) for i, (d, k) in enumerate(docs[:n])]
    return out


def update_field_frequency(root):
    items = []
    for r, state, obj in events(load(root, "topic_records")):
        if obj is None or text(get(obj, "operationType")) != "update" or text(get(obj, "ns", "coll")) is None:
            continue
        items.append((r, obj))
    items = first_copies(items, lambda it: token(it[1]))
    totals, c = Counter(), Counter()
    for r, obj in items:
        coll = text(get(obj, "ns", "coll"))
        totals[coll] += 1
        names = set()
        uf = get(obj, "updateDescription", "updatedFields")
        if isinstance(uf, dict):
            names |= {(k, "updated") for k in uf}
        rf = get(obj, "updateDescription", "removedFields")
        if isinstance(rf, list):
            names |= {(k, "removed") for k in rf if isinstance(k, str)}
        for f, ch in names:
            c[(coll, f, ch)] += 1
    return [(coll, f, ch, n, n / totals[coll]) for (coll, f, ch), n in c.items()]


def order_lines(root):
    items = []
    for r, state, obj in events([r for r in load(root, "topic_records") if r["topic"] == SALES]):
        if obj is None or get(obj, "operationType") != "insert":
            continue
        t = integer(get(obj, "clusterTime", "$timestamp", "t"))
        d = get(obj, "fullDocument")
        if t is None or not isinstance(d, dict):
            continue
        items.append((r, obj, t, text(d.get("product", MISSING)), money(d.get("sales", MISSING))))
    return first_copies(items, lambda it: token(it[1]))


def product_sales_daily(root):
    per = defaultdict(list)
    for r, obj, t, product, amount in order_lines(root):
        per[(day_of(t), product)].append(amount)
    return [(*k, len(v), sum((a for a in v if a is not None), Decimal("0.00")) if any(a is not None for a in v) else None,
             sum(a is None for a in v)) for k, v in per.items()]


def product_revenue_rank(root):
    per = defaultdict(list)
    for r, obj, t, product, amount in order_lines(root):
        if product is not None:
            per[product].append(amount)
    rows = [(p, sum(a for a in v if a is not None), len(v)) for p, v in per.items() if any(a is not None for a in v)]
    return [(p, rev, n, 1 + sum(1 for _, r2, _ in rows if r2 > rev)) for p, rev, n in rows]


def sales_running_total(root):
    per = defaultdict(lambda: defaultdict(lambda: Decimal("0.00")))
    for r, obj, t, product, amount in order_lines(root):
        if product is not None:
            per[product][day_of(t)] += amount or Decimal("0.00")
    out = []
    for p, days in per.items():
        run = Decimal("0.00")
        for d in sorted(days):
            run += days[d]
            out.append((p, d, days[d], run))
    return out


def sales_moving_average_7d(root):
    per = defaultdict(lambda: Decimal("0.00"))
    for r, obj, t, product, amount in order_lines(root):
        per[day_of(t)] += amount or Decimal("0.00")
    if not per:
        return []
    out, d = [], min(per)
    while d <= max(per):
        window = sum((per.get(d - dt.timedelta(days=k), Decimal("0.00")) for k in range(7)), Decimal("0.00"))
        out.append((d, per.get(d, Decimal("0.00")), float(window) / 7))
        d += dt.timedelta(days=1)
    return out


def sales_by_hour_of_day(root):
    per = defaultdict(list)
    for r, obj, t, product, amount in order_lines(root):
        per[(t % 86400) // 3600].append(amount)
    return [(h, len(v), sum((a for a in v if a is not None), Decimal("0.00")),
             (float(sum(a for a in v if a is not None)) / sum(a is not None for a in v)) if any(a is not None for a in v) else None)
            for h, v in per.items()]


def product_name_variants(root):
    items = []
    for r, state, obj in events([r for r in load(root, "topic_records") if r["topic"] == SALES]):
        p = string(get(obj, "fullDocument", "product")) if obj else None
        if p is not None:
            items.append((r, obj, p))
    per = defaultdict(list)
    for r, obj, p in first_copies(items, lambda it: token(it[1])):
        per[unicodedata.normalize("NFC", p.strip()).lower()].append(p)
    return [(k, sorted(set(v)), len(v)) for k, v in per.items() if len(set(v)) >= 2]


def heavy_hitter_counts(root):
    lines = order_lines(root)
    return len(lines), Counter(p for _, _, _, p, _ in lines if p is not None)


def readings(root, dedupe=True, need_t=False, distinct=False):
    rows = [r for r in load(root, "topic_records") if r["topic"] == CLIMATE]
    if distinct:
        rows = distinct_records(rows)
    items = []
    for r, state, obj in events(rows):
        d = get(obj, "fullDocument") if obj else MISSING
        if not isinstance(d, dict):
            continue
        t = integer_or_text(get(obj, "clusterTime", "$timestamp", "t"))
        if need_t and t is None:
            continue
        items.append(dict(r=r, obj=obj, t=t, i=integer_or_text(get(obj, "clusterTime", "$timestamp", "i")),
                          doc=text(get(d, "_id", "$oid")), lat=numeric(d.get("lat", MISSING)),
                          lon=numeric(d.get("lon", MISSING)), anom=usable(numeric(d.get("anom", MISSING))),
                          token=token(obj)))
    if dedupe:
        items = [x[1] for x in first_copies([(x["r"], x) for x in items], lambda it: it[1]["token"])]
    return items


def complete(rows):
    return [x for x in rows if x["lat"] is not None and x["lon"] is not None and x["anom"] is not None]


def cell10(v):
    return int(math.floor(v / 10) * 10)


def anomaly_heat_grid(root):
    per = defaultdict(list)
    for x in complete(readings(root)):
        if -90 <= x["lat"] <= 90 and -180 <= x["lon"] <= 180:
            per[(cell10(x["lat"]), cell10(x["lon"]))].append(x["anom"])
    return [(*k, len(v), sum(v) / len(v), min(v), max(v)) for k, v in per.items()]


def climate_daily_anomaly_stats(root):
    per = defaultdict(list)
    for x in readings(root, need_t=True):
        per[day_of(x["t"])].append(x)
    out = []
    for d, xs in per.items():
        a = [x["anom"] for x in xs if x["anom"] is not None]
        mean = sum(a) / len(a) if a else None
        sd = math.sqrt(sum((v - mean) ** 2 for v in a) / (len(a) - 1)) if len(a) >= 2 else None
        out.append((d, len(xs), len(a), mean, sd, min(a) if a else None, max(a) if a else None,
                    len({x["doc"] for x in xs if x["anom"] is not None and x["doc"] is not None})))
    return out


def climate_cell_trend(root):
    per = defaultdict(list)
    for x in complete(readings(root, need_t=True)):
        per[(cell10(x["lat"]), cell10(x["lon"]))].append((x["t"] / 86400, x["anom"]))
    out = []
    for k, pts in per.items():
        n = len(pts)
        mx = sum(p[0] for p in pts) / n
        my = sum(p[1] for p in pts) / n
        sxx = sum((p[0] - mx) ** 2 for p in pts)
        slope = sum((p[0] - mx) * (p[1] - my) for p in pts) / sxx if n >= 2 and sxx > 0 else None
        out.append((*k, n, slope, my))
    return out


def anomaly_outliers(root):
    xs = [x for x in complete(readings(root)) if x["token"] is not None]
    per = defaultdict(list)
    for x in xs:
        per[(cell10(x["lat"]), cell10(x["lon"]))].append(x)
    out = []
    for k, cs in per.items():
        if len(cs) < 10:
            continue
        m = sum(x["anom"] for x in cs) / len(cs)
        sd = math.sqrt(sum((x["anom"] - m) ** 2 for x in cs) / len(cs))
        if sd == 0:
            continue
        for x in cs:
            z = (x["anom"] - m) / sd
            if abs(z) > 3:
                out.append((x["token"], x["doc"], *k, x["anom"], z))
    return out


def station_latest_reading(root):
    per = defaultdict(list)
    for x in readings(root, dedupe=False, need_t=True, distinct=True):
        if x["lat"] is not None and x["lon"] is not None:
            per[(x["lat"] + 0.0, x["lon"] + 0.0)].append(x)
    out = []
    for (la, lo), xs in per.items():
        b = max(xs, key=lambda x: (x["t"], x["i"] is not None, x["i"] or 0, x["r"]["partition"], x["r"]["offset"]))
        out.append((la, lo, b["doc"], b["anom"], ts_of(b["t"]), len(xs)))
    return out


def anomaly_region_components(root):
    per = defaultdict(list)
    for x in complete(readings(root)):
        per[(x["lat"], x["lon"])].append(x["anom"])
    warm = {k: sum(v) / len(v) for k, v in per.items() if sum(v) / len(v) > 1.0}
    cells = sorted(warm)
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for a in cells:
        for b in cells:
            if a < b:
                dlon = abs(a[1] - b[1]) % 360
                if abs(a[0] - b[0]) <= 2.5 and min(dlon, 360 - dlon) <= 2.5:
                    ra, rb = find(a), find(b)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    size = Counter(find(c) for c in cells)
    return [(c[0], c[1], warm[c], find(c)[0], find(c)[1], size[find(c)]) for c in cells]


def band30(lat):
    if lat is None:
        return None
    if -90 <= lat < 90:
        return int(math.floor(lat / 30) * 30)
    return 60 if lat == 90 else None


def quantile_groups(root):
    per = defaultdict(list)
    for x in readings(root, dedupe=False):
        b = band30(x["lat"])
        if x["anom"] is not None and b is not None:
            per[b].append(x["anom"])
    return per


def cell_daily_anomaly_change(root):
    per = defaultdict(list)
    for x in complete(readings(root, need_t=True)):
        per[(x["lat"] + 0.0, x["lon"] + 0.0, day_of(x["t"]))].append(x["anom"])
    means = {k: sum(v) / len(v) for k, v in per.items()}
    byloc = defaultdict(list)
    for (la, lo, d) in means:
        byloc[(la, lo)].append(d)
    out = []
    for (la, lo), days in byloc.items():
        days.sort()
        for k, d in enumerate(days):
            prev = days[k - 1] if k else None
            m = means[(la, lo, d)]
            out.append((la, lo, d, m, prev, None if prev is None else m - means[(la, lo, prev)]))
    return out


def hottest_cells_monthly(root):
    per = defaultdict(list)
    for x in complete(readings(root, need_t=True)):
        per[(day_of(x["t"]).replace(day=1), cell10(x["lat"]), cell10(x["lon"]))].append(x["anom"])
    bym = defaultdict(list)
    for (m, la, lo), v in per.items():
        if len(v) >= 5:
            bym[m].append((-(sum(v) / len(v)), la, lo, len(v)))
    out = []
    for m, cs in bym.items():
        cs.sort()
        out += [(m, k + 1, la, lo, n, -neg) for k, (neg, la, lo, n) in enumerate(cs[:5])]
    return out


def zonal_monthly_anomaly(root):
    per = defaultdict(list)
    for x in readings(root, need_t=True):
        b = band30(x["lat"])
        if x["anom"] is not None and b is not None:
            per[(day_of(x["t"]).replace(day=1), b)].append(x)
    return [(*k, len(v), sum(x["anom"] for x in v) / len(v), len({x["doc"] for x in v if x["doc"] is not None}))
            for k, v in per.items()]


def _doc_sequences(root, need_db=False, ops=None):
    per = defaultdict(list)
    for r, obj, coll, doc, t, op in doc_events(root, need_op=True):
        db = text(get(obj, "ns", "db"))
        if need_db and db is None:
            continue
        if ops and op not in ops:
            continue
        i = integer_or_text(get(obj, "clusterTime", "$timestamp", "i"))
        key = (db, coll, doc) if need_db else (coll, doc)
        per[key].append(((t, i is not None, i or 0, r["offset"], r["partition"]), r, obj, t, op))
    for v in per.values():
        v.sort(key=lambda x: x[0])
    return per


def document_version_history(root):
    out = []
    for (coll, doc), evs in _doc_sequences(root).items():
        for k, (_, r, obj, t, op) in enumerate(evs):
            nxt = evs[k + 1][3] if k + 1 < len(evs) else None
            fd = get(obj, "fullDocument")
            out.append((coll, doc, k + 1, ts_of(t), None if nxt is None else ts_of(nxt), op,
                        nxt is None and op != "delete", json.dumps(fd) if isinstance(fd, dict) else None))
    return out


def document_lifetimes(root):
    out = []
    for (coll, doc), evs in _doc_sequences(root).items():
        ins = next((k for k, e in enumerate(evs) if e[4] == "insert"), None)
        if ins is None:
            continue
        dele = next((k for k in range(ins + 1, len(evs)) if evs[k][4] == "delete"), None)
        if dele is None:
            continue
        out.append((coll, doc, ts_of(evs[ins][3]), ts_of(evs[dele][3]), evs[dele][3] - evs[ins][3], dele - ins - 1))
    return out


def orphan_change_events(root):
    exported = {(s["db"], s["coll"], s["doc_oid"]) for s in load(root, "collection_snapshot")}
    out = []
    for key, evs in _doc_sequences(root, need_db=True, ops=("insert", "update", "replace", "delete")).items():
        exists = key in exported
        for _, r, obj, t, op in evs:
            if op == "insert" and exists:
                out.append((token(obj), *key, op, t, "duplicate_insert"))
            elif op != "insert" and not exists:
                out.append((token(obj), *key, op, t, "missing_document"))
            if op == "insert":
                exists = True
            elif op == "delete":
                exists = False
    return out


def current_document_state(root):
    export = {}
    for s in load(root, "collection_snapshot"):
        export[(s["db"], s["coll"], s["doc_oid"])] = s
    seqs = _doc_sequences(root, need_db=True)
    out = []
    for key in set(export) | set(seqs):
        s = export.get(key)
        state = None
        if s is not None:
            v = strict(s["doc_json"])
            state = dict(v) if isinstance(v, dict) else None
        last_t = None
        for _, r, obj, t, op in seqs.get(key, []):
            if s is not None and ts_of(t) < s["exported_at"]:
                continue
            fd = get(obj, "fullDocument")
            if op in ("insert", "replace", "update") and isinstance(fd, dict):
                state = dict(fd)
            elif op == "update":
                if state is not None:
                    uf = get(obj, "updateDescription", "updatedFields")
                    rf = get(obj, "updateDescription", "removedFields")
                    if isinstance(uf, dict):
                        state.update(uf)
                    if isinstance(rf, list):
                        for f in rf:
                            if isinstance(f, str):
                                state.pop(f, None)
            elif op == "delete":
                state = None
            else:
                continue
            last_t = t
        if state is not None:
            out.append((*key, state, last_t))
    return out


def net_sales_by_product(root):
    per = defaultdict(list)
    for db, coll, doc, state, last_t in current_document_state(root):
        if (db, coll) == ("csv_data", "adv_works"):
            per[string(state.get("product"))].append(money(state.get("sales", MISSING)))
    return [(p, len(v), sum((a for a in v if a is not None), Decimal("0.00")) if any(a is not None for a in v) else None,
             sum(a is None for a in v)) for p, v in per.items()]


def snapshot_profile(root):
    rows = {tuple(sorted(r.items())) for r in load(root, "collection_snapshot")}
    per = defaultdict(list)
    for t in rows:
        r = dict(t)
        per[(r["db"], r["coll"])].append(r)
    out = []
    for k, rs in per.items():
        bad = mism = 0
        for r in rs:
            v = strict(r["doc_json"])
            if not isinstance(v, dict):
                bad += 1
            elif text(get(v, "_id", "$oid")) != r["doc_oid"]:
                mism += 1
        out.append((*k, len(rs), bad, mism, sum(len(r["doc_json"].encode()) > 2048 for r in rs),
                    min(r["exported_at"] for r in rs), max(r["exported_at"] for r in rs)))
    return out


def document_update_sessions(root):
    per = defaultdict(list)
    for r, obj, coll, doc, t, op in doc_events(root):
        per[(coll, doc)].append(t)
    out = []
    for k, ts in per.items():
        ts.sort()
        start, prev, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - prev > 1800:
                out.append((*k, ts_of(start), ts_of(prev), n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((*k, ts_of(start), ts_of(prev), n))
    return out


def message_class(payload):
    v = strict(payload)
    if v is MISSING:
        return "not_json"
    if not isinstance(v, dict):
        return "not_object"
    st = v.get("status", MISSING)
    if st == "error":
        return "error_status"
    if st != "success" or not isinstance(st, str):
        return "other_status"
    if not is_num(v.get("total_order_count", MISSING)):
        return "bad_total"
    return "valid"


def latest_valid_total(root):
    msgs = {tuple(sorted(m.items())) for m in load(root, "live_messages")}
    valid = [dict(m) for m in msgs if message_class(dict(m)["payload"]) == "valid"]
    if not valid:
        return [(None,)]
    last = max(valid, key=lambda m: (m["received_at"], m["msg_id"]))
    return [(int(json.loads(last["payload"])["total_order_count"]),)]


def live_message_quality(root):
    msgs = [dict(m) for m in {tuple(sorted(m.items())) for m in load(root, "live_messages")}]
    per = defaultdict(list)
    for m in msgs:
        per[(m["conn_id"], message_class(m["payload"]))].append(m["received_at"])
    return [(*k, len(v), min(v), max(v)) for k, v in per.items()]


def live_connection_totals(root):
    msgs = [dict(m) for m in {tuple(sorted(m.items())) for m in load(root, "live_messages")}]
    per = defaultdict(list)
    for m in msgs:
        if message_class(m["payload"]) == "valid":
            per[m["conn_id"]].append(m)
    out = []
    for c, ms in per.items():
        last = max(ms, key=lambda m: (m["received_at"], m["msg_id"]))
        out.append((c, int(json.loads(last["payload"])["total_order_count"]), last["received_at"], len(ms)))
    return out


def scrub_parse_losses(root):
    out = []
    for r in distinct_records(load(root, "topic_records")):
        cs, cobj = parse(clean_text(r["value"]))
        ss, sobj = parse(scrub_text(r["value"]))
        if cobj is not None and get(cobj, "operationType") not in (MISSING, None):
            if sobj is None or get(sobj, "operationType") in (MISSING, None):
                f, sid, _ = unframe(r["value"])
                out.append((*recid(r), f, sid, len(r["value"])))
    return out


def live_total_accuracy(root):
    arrived = {}
    for r, state, obj in events([r for r in load(root, "topic_records") if r["topic"] == SALES]):
        if obj is not None and get(obj, "operationType") == "insert" and integer(get(obj, "clusterTime", "$timestamp", "t")) is not None:
            key = token(obj) or recid(r)
            arrived[key] = min(r["timestamp"], arrived.get(key, r["timestamp"]))
    out = {}
    for m in load(root, "live_messages"):
        if message_class(m["payload"]) == "valid":
            shown, total = int(json.loads(m["payload"])["total_order_count"]), sum(a <= m["received_at"] for a in arrived.values())
            out[m["msg_id"]] = (m["msg_id"], m["conn_id"], m["received_at"], shown, total, shown - total)
    return list(out.values())


def revenue_restatements(root):
    per = defaultdict(lambda: [0, Decimal(0)])
    for (coll, _), versions in _doc_sequences(root).items():
        if coll != "adv_works" or versions[0][4] != "insert":
            continue
        born, amount = day_of(versions[0][3]), None
        for _, r, obj, t, op in versions:
            before, doc = amount, get(obj, "fullDocument")
            updated, removed = get(obj, "updateDescription", "updatedFields", "sales"), get(obj, "updateDescription", "removedFields")
            if op == "delete":
                amount = None
            elif isinstance(doc, dict):
                amount = money(doc.get("sales"))
            elif updated is not MISSING:
                amount = money(updated)
            elif isinstance(removed, list) and "sales" in removed:
                amount = None
            cell = per[born, (day_of(t) - born).days]
            cell[0] += 1
            cell[1] += (amount or 0) - (before or 0)
    out, so_far = [], {}
    for (day, age), (n, change) in sorted(per.items()):
        so_far[day] = so_far.get(day, 0) + change
        out.append((day, age, n, change, so_far[day]))
    return out


def replayable_events(root):
    """(topic, token) to the document, the order keys and the object of its first copy."""
    out = {}
    for r, state, obj in events(load(root, "topic_records")):
        t = integer_or_text(get(obj, "clusterTime", "$timestamp", "t")) if obj is not None else None
        doc = text(get(obj, "documentKey", "_id", "$oid")) if obj is not None else None
        if t is None or doc is None or token(obj) is None:
            continue
        key, place = (r["topic"], token(obj)), (r["partition"], r["offset"])
        if key not in out or place < out[key][0]:
            i = integer_or_text(get(obj, "clusterTime", "$timestamp", "i"))
            out[key] = place, doc, (t, i is not None, i or 0), obj
    return {k: v[1:] for k, v in out.items()}


def arrival_order_conflicts(root):
    per = defaultdict(list)
    for r, state, obj in events(distinct_records(load(root, "topic_records"))):
        if obj is None:
            continue
        coll, doc, op = text(get(obj, "ns", "coll")), text(get(obj, "documentKey", "_id", "$oid")), text(get(obj, "operationType"))
        t, i = (integer_or_text(get(obj, "clusterTime", "$timestamp", x)) for x in "ti")
        if None not in (coll, doc, op, t):
            per[coll, doc].append(((t, i is not None, i or 0), (r["timestamp"], r["partition"], r["offset"]), op))
    out = []
    for key, rows in per.items():
        newest, kept = max(rows), max(rows, key=lambda x: x[1])
        if kept[0] < newest[0]:
            problem = "outdated" if (newest[2] == "delete") == (kept[2] == "delete") else "resurrected" if newest[2] == "delete" else "lost"
            out.append((*key, newest[2], ts_of(newest[0][0]), kept[2], ts_of(kept[0][0]), problem))
    return out


def sales_total_reconciliation(root):
    rows = [r for r in load(root, "topic_records") if r["topic"] == SALES]
    has_id = lambda it: it[2] is not None and text(get(it[2], "fullDocument", "_id", "$oid")) is not None
    readable = [it for it in events(rows) if has_id(it)]
    named = [it for it in readable if token(it[2]) is not None]
    distinct = first_copies(named, lambda it: token(it[2])) + [it for it in readable if token(it[2]) is None]
    state = [(doc, last_t) for db, coll, _, doc, last_t in current_document_state(root) if (db, coll) == ("csv_data", "adv_works")]
    steps = [("reported", [it[2]["fullDocument"] for it in events(rows, "scrub") if has_id(it)]), ("readable", [it[2]["fullDocument"] for it in readable]),
             ("distinct", [it[2]["fullDocument"] for it in distinct]), ("changed", [d for d, t in state if t is not None]), ("current", [d for d, _ in state])]
    out, before = [], None
    for step, (stage, docs) in enumerate(steps, 1):
        amounts = [m for d in docs if (m := money(d.get("sales"))) is not None]
        total = sum(amounts, Decimal(0))
        out.append((step, stage, len(amounts), total, None if before is None else total - before))
        before = total
    return out


def product_discounts_monthly(root):
    per = defaultdict(list)
    for r, state, obj in first_copies([it for it in events([r for r in load(root, "topic_records") if r["topic"] == SALES]) if it[2] is not None and token(it[2]) is not None
                                       and text(get(it[2], "operationType")) is not None and integer(get(it[2], "clusterTime", "$timestamp", "t")) is not None], lambda it: token(it[2])):
        doc = get(obj, "fullDocument")
        name, qty, sales = text(get(doc, "product")), integer(get(doc, "qty")), money(get(doc, "sales"))
        if obj["operationType"] == "insert" and name is not None and qty is not None and qty >= 1 and sales is not None and sales > 0:
            month = day_of(get(obj, "clusterTime", "$timestamp", "t")).replace(day=1)
            per[month, unicodedata.normalize("NFC", name.strip()).lower()].append(((sales / qty).quantize(CENT, ROUND_HALF_UP), qty, sales))
    out = []
    for key, lines in per.items():
        prices = Counter(p for p, _, _ in lines)
        usual = max(prices, key=lambda p: (prices[p], p))
        low = [x for x in lines if x[0] < usual]
        out.append((*key, usual, len(lines), len(low), sum(s for _, _, s in lines), sum((usual * q - s for _, q, s in low), Decimal(0))))
    return out


def warm_spells(root, least=5):
    per = defaultdict(lambda: defaultdict(list))
    for x in complete(readings(root, need_t=True)):
        per[cell10(x["lat"]), cell10(x["lon"])][day_of(x["t"])].append(x["anom"])
    out = []
    for place, days in per.items():
        warm = {d: sum(v) / len(v) for d, v in days.items() if sum(v) / len(v) > 1 + 1e-9}
        for first in warm:
            if first - dt.timedelta(1) in warm:
                continue
            run = [first]
            while run[-1] + dt.timedelta(1) in warm:
                run.append(run[-1] + dt.timedelta(1))
            if len(run) >= least:
                means = [warm[d] for d in run]
                out.append((*place, first, run[-1], len(run), sum(len(days[d]) for d in run), sum(means) / len(means), max(means)))
    return out
