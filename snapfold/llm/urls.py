"""URL filter: host and path rules, and a character language model for the rest.

Rules decide the URLs they cover. Two variable-order Markov models, one of
accepted and one of rejected URLs, judge the others. Each predicts a character
from up to ``ORDER`` characters before it, and blends every order with the next
shorter one by how often it saw the context. The verdict compares the two
log-likelihoods per character with a threshold calibrated on URLs that the
models were not fitted on.

``filter_urls`` counts the characters of every URL that a rule decides, and
keeps the models as tables of windows: a character with the ``ORDER`` before
it. ``fit_urls`` gives the same models for lists of URLs in memory.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold import storage

ORDER = 6
# Thresholds are whole multiples of half a step; scores are counted by step.
STEPS = 1024
# Logarithms are added as whole numbers of this size, so that sums don't depend on the order of rows.
UNIT = 1e-9
# Characters scored at a time, which bounds a task's memory.
BLOCK = 1 << 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers a URL, or null.

    A rule is a host followed by the start of a path, such as ``example.com/en/``.
    It covers the host and all its subdomains.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        covered = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        out = F.when(covered, F.lit(rule)).otherwise(out)
    return out


def _once(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _by_rules(url: Column, rules: dict[str, str]) -> Column:
    """Struct (host, path, rule, verdict); rule and verdict are null where no rule covers the URL."""

    def verdict(u: Column) -> Column:
        out = F.lit(None).cast("string")
        for rule, decision in rules.items():
            out = F.when(u["rule"] == rule, F.lit(decision)).otherwise(out)
        return out

    parts = F.struct(host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = _once(parts, lambda u: F.struct(u["host"].alias("host"), u["path"].alias("path"), rule_for(u["host"], u["path"], rules).alias("rule")))
    return _once(ruled, lambda u: F.struct(u["host"].alias("host"), u["path"].alias("path"), u["rule"].alias("rule"), verdict(u).alias("verdict")))


def _back(values: np.ndarray, n: int) -> np.ndarray:
    """Every position's value ``n`` places earlier; 0 where there is none."""
    return np.concatenate([np.zeros(min(n, len(values)), values.dtype), values[: max(0, len(values) - n)]])


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, each with ``ORDER`` start signs and an end sign, and where each begins."""
    padded = "".join("\x02" * ORDER + t + "\x03" for t in texts)
    begins = np.cumsum([0] + [len(t) + ORDER + 1 for t in texts])[:-1]
    return np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64), begins


class MarkovModel:
    """Character probabilities from contexts of every length up to ``ORDER``.

    Level n numbers the strings of n + 1 characters in the training texts. A
    string's key joins the number of its last n characters with the character
    before them, so lookups are exact and take many texts at once.
    """

    def __init__(self, texts: list[str]):
        chars, begins = _joined(texts)
        judged = np.ones(len(chars), bool)
        judged[(begins[:, None] + np.arange(ORDER)).ravel()] = False
        at = np.flatnonzero(judged)
        number, contexts = np.zeros(len(chars), np.int64), 1
        self.levels = []
        for n in range(ORDER + 1):
            before = _back(number, 1)[at] if n else number[at]
            keys, number = np.unique(number << 21 | _back(chars, n), return_inverse=True)
            _, first = np.unique(number[at], return_index=True)
            after = np.bincount(number[at], minlength=len(keys) + 1)
            seen = np.bincount(before, minlength=contexts + 1)
            kinds = np.bincount(before[first], minlength=contexts + 1)  # different characters after each context
            self.levels.append((keys, *(c.astype(np.int32) for c in (after, seen, kinds))))
            contexts = len(keys)

    def _log_chances(self, chars: np.ndarray) -> np.ndarray:
        """Log-probability of every character after those before it."""
        chance = np.full(len(chars), 1 / 256)
        number, before = np.zeros(len(chars), np.int64), np.zeros(len(chars), np.int64)
        for n, (keys, after, seen, kinds) in enumerate(self.levels):
            # Unknown strings have the number -1, which reads the 0 at the end of every count.
            total, new = seen[before], kinds[before]  # ``new``: weight left to shorter contexts
            known = np.flatnonzero(number >= 0)
            wanted = number[known] << 21 | _back(chars, n)[known]
            place = np.searchsorted(keys, wanted)
            number = np.full(len(chars), -1)
            number[known] = np.where(np.append(keys, -1)[place] == wanted, place, -1)
            chance = np.where(total > 0, (after[number] + new * chance) / np.maximum(total + new, 1), chance)
            before = _back(number, 1)
        return np.log(chance)

    def log_likelihoods(self, texts: list[str]) -> np.ndarray:
        """Natural log of the probability of each whole text, its end included."""
        chars, begins = _joined(texts)
        logs = np.zeros(len(chars))
        for start in range(0, len(chars), BLOCK):
            lead = min(start, ORDER + 1)  # a character depends on no more than this many before it
            logs[start : start + BLOCK] = self._log_chances(chars[start - lead : start + BLOCK])[lead:]
        logs[(begins[:, None] + np.arange(ORDER)).ravel()] = 0.0
        return np.add.reduceat(logs, begins) if texts else np.zeros(0)


@dataclass
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float

    def scores(self, urls: list[str]) -> np.ndarray:
        """Log-likelihood ratio per character of each URL; higher is likelier to be accepted."""
        lengths = np.array([len(u) + 1 for u in urls])
        return (self.accepted.log_likelihoods(urls) - self.rejected.log_likelihoods(urls)) / lengths


def calibrate(accepted: dict[int, int], rejected: dict[int, int]) -> float:
    """The threshold with the best mean accuracy over both kinds of URL (0 if either is missing).

    Both count URLs by their score, rounded down to whole steps of 1 / ``STEPS``.
    """
    if not accepted or not rejected:
        return 0.0
    steps = sorted({*accepted, *rejected})
    a, r = (np.array([counts.get(s, 0) for s in steps]) for counts in (accepted, rejected))
    right = a[::-1].cumsum()[::-1] / a.sum() + (r.cumsum() - r) / r.sum()
    best = np.flatnonzero(right >= right.max() - 1e-12)
    at = best[len(best) // 2]
    below = steps[at - 1] + 1 if at else steps[at]
    return (below + steps[at]) / 2 / STEPS


def fit_urls(accepted: list[str], rejected: list[str]) -> UrlModel:
    """Models from four fifths of the URLs, the threshold from the rest."""
    model = UrlModel(MarkovModel([u for i, u in enumerate(accepted) if i % 5]), MarkovModel([u for i, u in enumerate(rejected) if i % 5]), 0.0)
    model.threshold = calibrate(*(Counter(np.floor(model.scores(urls[::5]) * STEPS).astype(int).tolist()) for urls in (accepted, rejected)))
    return model


def held_out(text: Column) -> Column:
    """True for the fifth of all URLs that calibrates the threshold."""
    return F.pmod(F.xxhash64(text), F.lit(5)) == 0


def _windows(text: Column) -> Column:
    """Every character of a URL, and its end sign, with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\x02" * ORDER), text, F.lit("\x03"))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))."), F.lit(1))


def _log_ratios(windows: DataFrame) -> DataFrame:
    """Log of the last character's chance among accepted URLs less that among rejected ones, for every window that is ``asked``.

    ``windows`` has each window once, with how often accepted (``allow``) and
    rejected (``block``) URLs hold it. The result has window and ratio, in ``UNIT``.
    """
    endings = F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.right(F.col("window"), n))).alias("ending")
    counts = windows.select("allow", "block", endings).groupBy("ending").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    context = Window.partitionBy(F.left(F.col("ending"), F.length("ending") - 1))

    def seen(kind: str) -> Column:
        return F.struct(F.col(kind).alias("after"), F.sum(kind).over(context).alias("total"), F.count_if(F.col(kind) > 0).over(context).alias("new")).alias(kind)

    def log_chance(kind: str) -> Column:
        def longer(chance: Column, level: Column) -> Column:
            c = level[kind]
            return F.when(c["total"] > 0, (c["after"] + c["new"] * chance) / (c["total"] + c["new"])).otherwise(chance)

        return F.log(F.aggregate("levels", F.lit(1 / 256), longer))

    levels = F.array_sort(F.collect_list(F.struct(F.length("ending").alias("length"), "allow", "block"))).alias("levels")
    asked = windows.where("asked").select("window", endings).join(counts.select("ending", seen("allow"), seen("block")), "ending")
    return asked.groupBy("window").agg(levels).select("window", F.round((log_chance("allow") - log_chance("block")) / UNIT).cast("long").alias("ratio"))


def _scored(pages: DataFrame, rules: dict[str, str], url: str) -> DataFrame:
    """Each different URL that needs a score, with its rows n, the verdict of the rules, and the score."""
    folder = storage.new_run_folder(pages.sparkSession, "urls")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return pages.sparkSession.read.parquet(f"{folder}/{name}")

    text = F.col("text")
    different = pages.select(F.coalesce(url, F.lit("")).alias("text")).groupBy("text").agg(F.count("*").alias("n"))
    texts = different.select("text", "n", _by_rules(text, rules)["verdict"].alias("verdict"), held_out(text).alias("held_out"))
    texts = stored(texts.withColumn("asked", F.col("held_out") | F.col("verdict").isNull()).withColumn("id", F.monotonically_increasing_id()), "texts")

    def learned(verdict: str) -> Column:
        return F.sum(F.when((F.col("verdict") == verdict) & ~F.col("held_out"), F.col("n")).otherwise(0)).alias(verdict)

    windows = texts.select("n", "verdict", "held_out", "asked", F.explode(_windows(text)).alias("window"))
    ratios = _log_ratios(stored(windows.groupBy("window").agg(learned("allow"), learned("block"), F.max("asked").alias("asked")), "windows"))
    found = texts.where("asked").select("id", F.explode(_windows(text)).alias("window")).join(ratios, "window")
    scores = found.groupBy("id").agg((F.sum("ratio") * UNIT / F.count("*")).alias("score"))
    return stored(texts.join(scores, "id").select("text", "n", "verdict", "score"), "scores")


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", out: str = "judged") -> DataFrame:
    """``pages`` with a struct ``out``: host, path, rule, verdict (``allow`` or ``block``) and score.

    The models learn from four fifths of all URLs that rules allow or block, and
    the rest calibrate the threshold. ``score`` is null where a rule decided. A
    null URL counts as empty; an empty one has host and path empty and is judged
    by the models like any other.
    """
    scored = _scored(pages, rules, url)
    by_step = scored.where("verdict is not null").groupBy("verdict", F.floor(F.col("score") * STEPS).alias("step")).agg(F.sum("n").alias("n")).collect()
    threshold = calibrate(*({r["step"]: r["n"] for r in by_step if r["verdict"] == v} for v in ("allow", "block")))

    scores = scored.where("verdict is null").select(F.col("text").alias(f"{out}_text"), F.col("score").alias(f"{out}_score"))
    judged = pages.withColumn(out, _by_rules(F.col(url), rules)).withColumn(f"{out}_text", F.coalesce(url, F.lit("")))
    chosen = F.when(F.col(f"{out}_score") >= threshold, F.lit("allow")).otherwise(F.lit("block"))
    verdict = F.coalesce(F.col(out)["verdict"], chosen)
    return (
        judged.join(scores, f"{out}_text", "left")
        .withColumn(out, F.col(out).withField("verdict", verdict).withField("score", F.col(f"{out}_score")))
        .drop(f"{out}_text", f"{out}_score")
    )
