"""URL filtering by rules, and by a linear model for URLs that no rule fits.

The model is a logistic regression on hashed character n-grams of host and path. A small
table of labelled URLs is enough to train it on the driver.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKETS = 1 << 16
GRAM_SIZES = (3, 4, 5)
# Labelled rows used at most; the first ones by URL when there are more.
MAX_LABELLED = 50_000
ROUNDS = 2_000
PENALTY = 1e-4
# Set on every fourth labelled URL, kept out of training: none of the ordinary ones scores higher.
BLOCK_SCORE = 0.4

# Words of hosts to block: gambling, adult content, pills, pirated goods, loans, advertising and spam.
BLOCKED_WORDS = """
casino poker slots betting bets jackpot roulette blackjack lottery gambling porn xxx adult sex sexy escorts hookup webcams nude milf
viagra cialis pills steroids warez keygen cracked torrents replica payday loans ads adserver adclick tracker popunder banners spam phishing malware
""".split()
# Words of ordinary hosts, many with the letters of a blocked one inside.
ALLOWED_WORDS = """
essex sussex middlesex sextant sextet sparkasse cassette therapist cocktail peacock alphabet better tibet diabetes sorbet abetting adulthood adultery
roads loads uploads downloads beads heads threads leads breads soundtrack racetrack tracks trackandfield spamalot spandau spanish spillway caterpillar pillow pillars
slotcars timeslot pokerwork casing casablanca occasion torrential cracker nutcracker replicate denuded banner-makers payroll payments loanwords balloon advice address
adventure admiral adsorption fishing dolphin malta software lotus allotment roulade jackdaw jacket black-forest gamble-family game garden news blog library university museum
weather recipes docs forum science city health history school music travel physics kitchen weekly daily mobile shop market bank church football chess theatre radio
village council hospital archive journal gallery railway airport harbour mountain river forest island castle bridge street house window table people others these
""".split()
# Both kinds of words stand beside the same others, under the same domains and before the same paths.
_FORMS = ("{}", "www.{}", "best-{}", "{}-online", "my{}", "{}24", "free-{}", "{}-world", "new{}", "m.{}", "the-{}", "{}zone")
_ENDS = (".com/", ".org/en/17", ".net/de/4051.html", ".co.uk/about", ".de/", ".info/index.html", ".example.org/fr/88", ".example.net/es/302", ".fr", ".example.com/news/2024/")

# Hosts and paths to block (1) and to allow (0), each word in every form.
LABELLED_URLS = [
    (f"http://{form.format(word)}{_ENDS[(7 * i + j) % len(_ENDS)]}", label)
    for words, label in ((BLOCKED_WORDS, 1), (ALLOWED_WORDS, 0))
    for i, word in enumerate(words)
    for j, form in enumerate(_FORMS)
]

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def _grams(kind: str, text: str) -> list[int]:
    text = f"^{text}$"
    return [zlib.crc32(f"{kind}{text[i : i + n]}".encode()) % BUCKETS for n in GRAM_SIZES for i in range(len(text) - n + 1)]


def train_url_model(labelled: DataFrame) -> np.ndarray:
    """Weights of n-gram buckets, and last the bias, from rows ``url, label`` (1: block)."""
    rows = labelled.where("url is not null and label is not null").orderBy("url", "label").limit(MAX_LABELLED).collect()
    weights = np.zeros(BUCKETS + 1)
    if not rows:
        return weights
    grams = [sorted({*_grams("host", host), *_grams("path", path)}) for host, path in (split_url(r["url"]) for r in rows)]
    row = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
    column, label = np.concatenate(grams), np.array([r["label"] for r in rows], float)
    for _ in range(ROUNDS):
        score = np.bincount(row, weights[column], len(rows)) + weights[-1]
        error = (label - 1 / (1 + np.exp(-score))) / len(rows)
        weights[:-1] += np.bincount(column, error[row], BUCKETS) - PENALTY * weights[:-1]
        weights[-1] += error.sum()
    return weights


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], weights: np.ndarray) -> DataFrame:
    """Judge each row of ``page_id, url``: ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score``.

    A rule is (``allow`` or ``block``, host, path). It fits its host and all subdomains
    where the URL's path starts with the rule's; the longest fitting rule (host and path
    together, the longer host on a tie) decides. Without one, ``rule`` is null and a score
    above BLOCK_SCORE blocks. A null URL, or one without ``://``, has an empty host and path.
    Rows are independent, other columns are ignored.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in rules:
        by_host.setdefault(host, []).append((path, verdict))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(100_000)
        def host_score(host: str) -> float:
            return float(weights[_grams("host", host)].sum())

        def matching(host: str, path: str) -> tuple[int, int, str | None, str | None]:
            best, at = (-1, -1, None, None), 0
            while at >= 0:
                part = host[at:]
                for start, verdict in by_host.get(part, ()):
                    if path.startswith(start):
                        best = max(best, (len(part + start), len(part), part + start, verdict), key=lambda b: b[:2])
                at = host.find(".", at) + 1 or -1
            return best

        for batch in batches:
            rows = []
            for url in batch["url"].to_pylist():
                host, path = split_url(url)
                score = 1 / (1 + np.exp(-(host_score(host) + weights[_grams("path", path)].sum() + weights[-1])))
                _, _, rule, verdict = matching(host, path)
                rows.append((host, path, rule, verdict or ("block" if score > BLOCK_SCORE else "allow"), float(score)))
            columns = [[r[i] for r in rows] for i in range(5)]
            types = [pa.string()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], *map(pa.array, columns, types)], ["page_id", "host", "path", "rule", "verdict", "score"])

    return pages.select("page_id", "url").mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string, score double")
