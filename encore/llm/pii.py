"""Personal data in texts: where it is, and redaction.

Fixed formats with their checks (address syntax, octet range, Luhn checksum,
digit count) always count.  Looser patterns propose further spans, for which
boosted trees judge form and context.  They learn to tell spans of the fixed
formats from made-up dates, amounts, versions and the like; other proposals
teach nothing, as they may be personal or not.  A span is added if its score
reaches the level at which held-out examples were right.  Everything runs as
Spark expressions on the row that holds the text.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.arrays import let, running_total, total
from encore.llm.rows import stored

KINDS = ("email", "ip", "card", "phone")
#: One match per span.  Possessive parts and borders keep each search linear in the text's length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Proposals: anything around an at sign, and runs of digits with the usual separators.
LOOSE = {
    "address": r"(?<![^\s@])[^\s@]++@[^\s@]*[A-Za-z0-9]",
    "number": r"(?<![\w@.%+-])[+(]?[0-9][0-9 ().-]{5,40}[0-9](?![\w@]|[ ().-]*[0-9])",
}
DIGITS = r"[0-9][0-9 ().-]{5,}[0-9]"
#: Shapes of what is not personal, each # a digit and each x a letter: dates, spans of years, amounts, decimals,
#: places, lists, order and book numbers, card-like numbers, versions; then quantities and names with an at sign.
IMPERSONAL = (
    "20##-0#-1#", "1#.0#.20##", "0#-1#-19##", "20##-0#-1# 1#", "19##-20##", "# ### ###", "## ### ###.##", "###.###.###", "#####.##", "3.########",
    "##.#### ##.####", "# # # # # # #", "## ## ## ##", "########", "##########", "############", "978-#-##-######-#",
    "################", "#### #### #### ####", "#.4##.#.#", "3##.#.##.#",
    "#@##", "xxx@xxxx", "xxxxx@x#", "xxxx@xxx/xxx", "xx@(xxx", "xxxx@xxxx:##")


def matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern as structs (``start``, ``end``, ``found``), in code points, end exclusive."""
    steps = F.filter(F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
        lambda found, gap: F.struct(found.alias("found"), (F.length(gap) + F.length(found)).alias("step"))),
        lambda x: x["found"].isNotNull())
    return let(steps, lambda s: F.zip_with(s, running_total(F.transform(s, lambda x: x["step"])), lambda x, end: F.struct(
        (end - F.length(x["found"])).alias("start"), end.alias("end"), x["found"].alias("found"))))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    def value(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    return total(F.transform(F.split(F.reverse(_digits(found)), "(?!^)(?!$)"), value)) % 10 == 0


def _octets(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^([0-9]?[0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda found: F.lit(True),
    "ip": _octets,
    "card": _luhn,
    "phone": lambda found: F.length(_digits(found)).between(8, 15),
}


def fixed_spans(text: Column, kind: str) -> Column:
    """Spans of one fixed format that pass its check."""
    return F.filter(matches(text, PATTERNS[kind]), lambda m: CHECKS[kind](m["found"]))


def _holds_fixed(found: Column) -> Column:
    """Whether a proposal holds a span of a fixed format."""
    tests = [F.exists(F.regexp_extract_all(found, F.lit(PATTERNS[k]), F.lit(0)), CHECKS[k]) for k in KINDS]
    return tests[0] | tests[1] | tests[2] | tests[3]


def _kind(found: Column) -> Column:
    digits = F.length(_digits(found))
    return (F.when(found.contains("@"), "email").when(found.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
            .when(digits >= 16, "card").otherwise("phone"))


def _count(found: Column, characters: str) -> Column:
    return F.length(found) - F.length(F.regexp_replace(found, characters, ""))


#: What the trees see of a proposal: its form, without a leading country code, and what stands before it.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "length": lambda p: F.length(F.regexp_replace(p["found"], r"^\+[0-9]{1,3} ?", "")),
    "digits": lambda p: F.length(_digits(F.regexp_replace(p["found"], r"^\+[0-9]{1,3} ?", ""))),
    "dots": lambda p: _count(p["found"], r"\."),
    "hyphens": lambda p: _count(p["found"], "-"),
    "spaces": lambda p: _count(p["found"], " "),
    "brackets": lambda p: _count(p["found"], "[()]"),
    "letters": lambda p: _count(p["found"], "[A-Za-z]"),
    "ends_in_letters": lambda p: p["found"].rlike(r"\.[A-Za-z]{2,}$").cast("int"),
    "grouped": lambda p: p["found"].rlike(r"[0-9]{3}\W{1,2}[0-9]{3}\W[0-9]{4}$").cast("int"),
    "checksum": lambda p: (F.length(_digits(p["found"])).between(16, 19) & _luhn(p["found"])).cast("int"),
    "octets": lambda p: (p["found"].rlike(r"^[0-9.]+$") & _octets(p["found"])).cast("int"),
    "after_word": lambda p: p["before"].rlike(r"\p{L}[,.:]? ?$").cast("int"),
    "after_sign": lambda p: p["before"].rlike(r"[=#$/:]\s?$").cast("int"),
}


def proposals(text: Column) -> Column:
    """Loose matches as structs (``start``, ``end``, ``found``, ``before``); overlaps with fixed spans included."""
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    found = F.concat(F.when(text.contains("@"), matches(text, LOOSE["address"])).otherwise(none),
                     F.when(text.rlike(DIGITS), matches(text, LOOSE["number"])).otherwise(none))
    return let(text, lambda t: F.transform(found, lambda m: m.withField(
        "before", F.substring(t, F.greatest(m["start"] - 3, F.lit(0)) + 1, F.least(m["start"], F.lit(4))))))


def _features(proposal: Column) -> Column:
    return F.struct(*(f(proposal).cast("double").alias(n) for n, f in FEATURES.items()))


@dataclass
class Judge:
    """Boosted trees as one expression of the features, and the score that each kind must reach."""

    trees: list[tuple[float, list]]
    levels: dict[str, float]

    def score(self, proposal: Column) -> Column:
        return self.score_of(_features(proposal))

    def score_of(self, features: Column) -> Column:
        """The score of a proposal whose features are known."""
        names = list(FEATURES)

        def grow(node: list) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, limit, low, high = node
            return F.when(seen[names[feature]] <= limit, grow(low)).otherwise(grow(high))

        def margin(row: Column) -> Column:
            nonlocal seen
            seen = row
            return sum((F.lit(w) * grow(t) for w, t in self.trees), F.lit(0.0))

        seen = features
        return 1 / (1 + F.exp(-2 * let(features, margin)))

    def accepts(self, proposal: Column) -> Column:
        if not self.levels:
            return F.lit(False)
        level = F.lit(2.0)
        for kind, least in self.levels.items():
            level = F.when(_kind(proposal["found"]) == kind, least).otherwise(level)
        return ~_holds_fixed(proposal["found"]) & (self.score(proposal) >= level)


def _parse_trees(description: str) -> list[list]:
    """Trees from the text form of a fitted model: [value] or [feature, limit, low, high]."""
    lines = [x.strip() for x in description.splitlines() if re.match(r"\s*(Tree|If|Else|Predict)", x)]
    at = 0

    def node() -> list:
        nonlocal at
        line = lines[at]
        at += 1
        if line.startswith("Predict"):
            return [float(line.split(":")[1])]
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        at += 1  # the matching Else
        return [int(feature), float(limit), low, node()]

    trees = []
    while at < len(lines):
        at += 1  # the line that names the tree
        trees.append(node())
    return trees


def _written_otherwise(found: Column) -> Column:
    """A span as it is and in other usual forms.

    Phone numbers: without country code and brackets, the groups joined by each
    usual separator.  Addresses: a plain name at a domain without subdomain.
    """
    plain = F.regexp_replace(found, r"^([A-Za-z]+)[^@]*@(?:.*\.)?([A-Za-z0-9-]+\.[A-Za-z]+)$", "$1@$2")
    own = F.regexp_replace(F.regexp_replace(found, r"^\+[0-9]{1,3}[ .-]?", ""), "[()]", "")
    numbers = F.array(found, *(F.regexp_replace(own, "[ .-]+", separator) for separator in "- ."))
    return F.when(_kind(found) == "phone", numbers).when(_kind(found) == "email", F.array(found, plain)).otherwise(F.array(found))


def _impersonal(each: int = 200) -> list[tuple[str]]:
    """Made-up texts that hold one number or name of each shape, which is not personal."""
    rng = random.Random(1)

    def fill(shape: str) -> str:
        return re.sub("[#x]", lambda m: rng.choice("0123456789" if m[0] == "#" else "abcdefghijklmnopqrstuvwxyz"), shape)

    return [(f"{fill('xxxx')} {rng.choice(('', '', '', '$', '#', '= '))}{fill(shape)} {fill('xxx')}",) for shape in IMPERSONAL for _ in range(each)]


def train(docs: DataFrame, text_column: str = "text", precision: float = 0.99, least_examples: int = 50) -> Judge:
    """Fit the judge on the proposals of all texts.

    Proposals with the same features are counted and learnt from once, with
    their number as weight, so the trees grow on a small table.
    Proposals that hold a span of a fixed format are right, also in
    other usual forms.  Made-up ones that are not personal are wrong.  Both count alike whatever their numbers.
    For each kind the judge accepts scores from the lowest level at which at
    least ``precision`` of ``least_examples`` or more held-out examples were
    right; a kind without such a level gets no further spans.
    """
    def proposed(texts: DataFrame, label: float) -> DataFrame:
        rows = texts.select(F.explode(proposals(F.col("text"))).alias("p"), F.pmod(F.xxhash64("text"), F.lit(3)).alias("part"))
        return rows.where(_holds_fixed(F.col("p.found")) == bool(label)).select(_kind(F.col("p.found")).alias("kind"), F.lit(label).alias("label"), "part", "p")

    right = proposed(docs.select(F.col(text_column).alias("text")).where("text is not null"), 1.0)
    right = right.withColumn("written", F.explode(_written_otherwise(F.col("p.found")))).withColumn("p", F.col("p").withField("found", F.col("written"))).drop("written")
    others = docs.sparkSession.createDataFrame(_impersonal(), "text string")
    rows = right.unionByName(proposed(others, 0.0)).select("kind", "label", "part", _features(F.col("p")).alias("features"))
    rows = stored(rows.groupBy(*rows.columns).agg(F.count("*").alias("n")), "proposals")
    sizes = {r["label"]: r["n"] for r in rows.where("part > 0").groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(sizes) < 2:
        return Judge([], {})
    weight = F.col("n") * F.when(F.col("label") == 1, sizes[0.0] / sizes[1.0]).otherwise(1.0)
    table = rows.select("label", "part", weight.alias("weight"), "features.*")
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table.where("part > 0"))
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1, checkpointInterval=-1, weightCol="weight").fit(table.select("features", "label", "weight"))
    judge = Judge(list(zip(model.treeWeights, _parse_trees(model.toDebugString))), {})
    held = (rows.where("part = 0").groupBy("kind", F.floor(judge.score_of(F.col("features")) * 100).alias("percent"))
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).collect())
    for kind in KINDS:
        own = sorted((r for r in held if r["kind"] == kind), key=lambda r: -r["percent"])
        all_right = sum(r["right"] for r in own)
        all_wrong = sum(r["n"] for r in own) - all_right
        n = right = 0
        for r in own:
            n, right = n + r["n"], right + r["right"]
            true, false = right / max(1, all_right), (n - right) / max(1, all_wrong)
            if n >= least_examples and true >= precision * (true + false):
                judge.levels[kind] = r["percent"] / 100
    return judge


def find(docs: DataFrame, judge: Judge, text_column: str = "text") -> DataFrame:
    """``docs`` with ``fixed`` and ``found``: arrays of structs (``kind``, ``start``, ``end``).

    Both are ordered by kind (email, ip, card, phone), then start; ``found``
    holds the fixed spans and those the judge adds.  Offsets are code points of
    the whole text, end exclusive.  A NULL or empty text has none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    fixed = {k: F.when(text.contains("@") if k == "email" else text.rlike(DIGITS), named(k, fixed_spans(text, k))).otherwise(none)
             for k in KINDS}
    added = F.filter(proposals(text), judge.accepts) if judge.levels else F.lit(None)
    out = docs.withColumns({f"encore_{k}": v for k, v in fixed.items()}).withColumn("encore_added", added)

    def with_added(kind: str) -> Column:
        own = F.col(f"encore_{kind}")
        if not judge.levels:
            return own
        more = named(kind, F.filter("encore_added", lambda m: _kind(m["found"]) == kind))
        return F.when(F.size("encore_added") > 0, F.array_sort(F.concat(own, more))).otherwise(own)

    groups = [with_added(k) for k in KINDS]
    out = out.withColumns({"fixed": F.concat(*(f"encore_{k}" for k in KINDS)), "found": F.concat(*groups)})
    return out.drop("encore_added", *(f"encore_{k}" for k in KINDS))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span (from :func:`find`) replaced by its kind in angle brackets.

    Of overlapping spans the one that starts first is named, and all of them are covered.
    """
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def cut(t: Column, a: Column, s: Column) -> Column:
        piece = F.concat(F.substring(t, a["at"] + 1, s["start"] - a["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                        F.when(s["start"] < a["at"], a["out"]).otherwise(F.array_append(a["out"], piece)).alias("out"))

    return F.when(F.size(spans) > 0, let(text, lambda t: F.aggregate(
        by_start, start, lambda a, s: cut(t, a, s),
        lambda a: F.concat(F.array_join(a["out"], ""), F.substring(t, a["at"] + 1, F.length(t)))))).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
