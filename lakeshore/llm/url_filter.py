"""Judge URLs by a list of host and path rules, kept as a sorted array of digests."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def write_rules(rules: dict[str, str]) -> str:
    """Write rules (host and path, and ``block`` or ``allow``) to a new local file and return its path.

    The file holds, sorted by digest: the number of rules, the 64-bit digest of
    each, where each string starts, and then a letter for the verdict and the
    string of each.
    """
    entries = sorted((xxhash.xxh64_intdigest(rule), rule.encode(), verdict) for rule, verdict in rules.items())
    strings = [verdict[:1].encode() + rule for _, rule, verdict in entries]
    starts = np.cumsum([0] + [len(s) for s in strings])
    handle, path = tempfile.mkstemp(prefix="url-rules-")
    with os.fdopen(handle, "wb") as file:
        file.write(np.array([len(entries), *(e[0] for e in entries), *starts], np.uint64).tobytes())
        file.writelines(strings)
    return path


@lru_cache(maxsize=4)
def open_rules(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Memory-map a file of :func:`write_rules`: digests, starts and bytes of the strings."""
    numbers = np.memmap(path, np.uint64, "r", shape=(1,))
    n = int(numbers[0])
    head = np.memmap(path, np.uint64, "r", shape=(2 * n + 2,))
    text = np.memmap(path, np.uint8, "r", offset=16 * n + 16) if n else np.zeros(0, np.uint8)
    return head[1:n + 1], head[n + 1:], text


def probe(candidates: list[bytes], digests: np.ndarray, starts: np.ndarray, text: np.ndarray) -> list[str | None]:
    """Verdict of each candidate string that is a rule, else None.

    One binary search finds the digests; the stored string then has to be equal,
    and of several rules with one digest each is compared.
    """
    wanted = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
    places = np.searchsorted(digests, wanted)
    out: list[str | None] = [None] * len(candidates)
    for k in np.flatnonzero(digests[np.minimum(places, len(digests) - 1)] == wanted) if len(digests) else []:
        place = int(places[k])
        while place < len(digests) and digests[place] == wanted[k]:
            stored = text[int(starts[place]):int(starts[place + 1])].tobytes()
            if stored[1:] == candidates[k]:
                out[k] = "block" if stored[:1] == b"b" else "allow"
            place += 1
    return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    part = lambda n: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(urls: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    A rule is a host and the start of a path. It fits the host and its
    subdomains, and the longest rule that fits decides. A URL that no rule fits,
    and one that is NULL or has no host, gets ``default`` and no rule. Columns
    that have the added names are replaced. Every executor gets the rules as
    one file and maps it into memory.
    """
    file = write_rules(rules)
    urls.sparkSession.sparkContext.addFile(file)
    name, lengths = os.path.basename(file), sorted({len(rule[rule.index("/"):]) for rule in rules})

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        digests, starts, text = open_rules(SparkFiles.get(name))
        for hosts, paths in batches:
            owners, candidates = [], []
            for row, (host, path) in enumerate(zip(hosts, paths)):
                labels = host.split(".") if host else []
                for first in range(len(labels)):
                    for length in lengths:
                        if length <= len(path):
                            owners.append(row)
                            candidates.append(".".join(labels[first:]) + path[:length])
            best: list[tuple[int, str | None, str]] = [(-1, None, default)] * len(hosts)
            for row, candidate, verdict in zip(owners, candidates, probe([c.encode() for c in candidates], digests, starts, text)):
                if verdict and len(candidate) > best[row][0]:
                    best[row] = (len(candidate), candidate, verdict)
            yield pd.DataFrame({"rule": pd.Series([b[1] for b in best], dtype=object), "verdict": [b[2] for b in best]})

    host, path = host_and_path(urls["url"])
    return (urls.withColumns({"host": host, "path": path}).withColumn("rule", judge("host", "path"))
            .withColumn("verdict", F.col("rule.verdict")).withColumn("rule", F.col("rule.rule")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), RULES).drop("url")
