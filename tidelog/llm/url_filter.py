"""Allows or blocks web addresses by rules and, where none fits, by a classifier.

A rule names a host, with its subdomains, and a path prefix. The classifier is a
logistic regression on hashed character n-grams of host and path. It learns from a
small table of labelled addresses; the one given here names common kinds of sites that
a corpus does without.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .logistic import Sparse, fit
from .textbytes import Block, mix, text_blocks

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Made-up addresses of unwanted and of ordinary sites.
BLOCKED = """
casino-online.example/play best-casino.example/bonus casino-spins.example/win royal-casino.example/ free-spins.example/slots
poker-win.example/join sport-bets.example/odds bets-today.example/live free-bet.example/offer lotto-win.example/ticket jackpot-win.example/
cheap-meds.example/order online-pills.example/buy diet-pills.example/ pills-shop.example/cheap cheap-viagra.example/
adult-chat.example/cams adult-video.example/ xxx-video.example/watch sex-cams.example/ porn-tube.example/hot escort-girls.example/
ads-server.example/click click-ads.example/banner ad-track.example/pixel track-click.example/ads pop-ads.example/ tracker-pixel.example/
spam-mail.example/list link-farm.example/seo seo-spam.example/links spam-links.example/ content-farm.example/ free-money.example/now
loan-cash.example/fast fast-loans.example/ get-rich.example/now crypto-double.example/ free-download-crack.example/keygen warez-crack.example/
""".split()
ALLOWED = """
city-library.example/catalogue news-daily.example/world school-board.example/minutes history-notes.example/rome open-data.example/tables
garden-club.example/roses weather-north.example/today museum-guide.example/rooms river-trail.example/maps cooking-at-home.example/soup
physics-lab.example/papers town-hall.example/forms bird-watch.example/spring train-times.example/ choir-society.example/concerts
music-school.example/lessons health-service.example/advice tax-office.example/ law-review.example/articles travel-notes.example/lisbon
science-weekly.example/stars code-docs.example/guide film-archive.example/1950 language-course.example/verbs farm-museum.example/
chess-club.example/games book-reviews.example/novels repair-cafe.example/bikes free-software.example/source linux-help.example/
""".split()
SIZE = 1 << 18
#: Log odds from which an address is blocked, 9 to 1: a wrong block loses a good page.
SURE = 2.2
LENGTHS = (3, 4, 5)
#: Labelled addresses that the fit uses at most.
SAMPLE = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path without query and fragment; both empty for null and without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in ordered), F.lit(None).cast("string"))


def _ngrams(block: Block) -> Sparse:
    rows, columns = [], []
    row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    packed = np.zeros(len(block.data), dtype=np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        packed = (packed[:len(block.data) - n + 1] << np.uint64(8)) | block.data[n - 1:]
        if n in LENGTHS and len(packed):
            inside = row[:len(packed)] == row[n - 1:]
            rows.append(row[:len(packed)][inside])
            columns.append((mix(packed[inside] + np.uint64(n << 56)) >> np.uint64(46)).astype(np.int64))
    row, column = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (rows, columns))
    return Sparse(row, column, 1 / np.sqrt(np.bincount(row, minlength=block.rows))[row])


def train(labelled: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Weights and intercept from at most ``sample`` rows of ``labelled(address, blocked)``; an address is host and path together."""
    rows = labelled.distinct().orderBy(F.xxhash64("address"), "blocked").limit(sample).collect()
    blocks = list(text_blocks(pa.array([r["address"] for r in rows], pa.string())))
    found = [_ngrams(b) for b in blocks]
    x = Sparse(*(np.concatenate([np.zeros(0, dtype=np.int64), *v]) for v in ([f.row + b.first for f, b in zip(found, blocks)], [f.column for f in found], [f.value for f in found])))
    x.row, x.column = x.row.astype(np.int64), x.column.astype(np.int64)
    return fit(x, np.array([int(r["blocked"]) for r in rows]), SIZE, sparing=0.0)


def judge(pages: DataFrame, url: str = "url", rules: dict[str, str] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Adds ``host``, ``path``, the ``rule`` that fits or null, ``block_score`` and ``verdict`` to every row.

    Where no rule fits, a ``block_score`` (log odds) above ``SURE`` means block. Columns of these names are replaced.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.drop("host", "path", "rule", "verdict", "block_score").withColumns({"host": host, "path": path})
    parsed = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    parsed = parsed.withColumn("verdict", ruled)
    if labelled is None:
        labelled = pages.sparkSession.createDataFrame([(a, True) for a in BLOCKED] + [(a, False) for a in ALLOWED], "address string, blocked boolean")
    weights, intercept = train(labelled)
    weights = weights.astype(np.float32)
    names = parsed.columns

    def score(batches):
        for batch in batches:
            z = [_ngrams(block).times(weights, block.rows) + intercept for block in text_blocks(batch.column(len(names)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(np.concatenate(z) if z else np.zeros(0))], names=[*names, "block_score"])

    scored = parsed.withColumn("_address", F.concat("host", "path")).mapInArrow(score, parsed.select(*names).schema.add("block_score", "double"))
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(F.col("block_score") > SURE, "block").otherwise("allow")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge(spark.read.parquet(table_path(root, "pages")).select("page_id", "url")).drop("url")
