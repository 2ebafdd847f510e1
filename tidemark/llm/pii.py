"""Personal data: rule-checked spans, and further ones that boosted trees select.

Four kinds are found by pattern and check: email, ip, card and phone.  Wider
generators propose more spans, one proposal for each kind a text could be, so
proposals overlap.  Boosted trees score them from their format and the words
around them.  They learn from checked spans that are rewritten in forms which the
patterns miss; a kind's threshold is the lowest score at which the proposals of
all documents were right often enough.  Checked spans always stay.

All of it is SQL functions: the trained trees become one expression, and spans
are found, scored and chosen within their row, in time that grows with the text
and not with its square.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut
from tidemark.llm.order_minhash import let

KINDS = ["email", "ip", "card", "phone"]

# What a kind looks like.  Possessive parts and the conditions on where a match may
# begin (not inside a run that was already tried) keep the search linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Wider patterns: addresses with any sign for "at" or no domain ending; runs of digits with up to two signs between them.
PROPOSALS = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[\[(]at[\])] ?)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+",
    "number": r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
}
PIECE = 256  # code points in a piece of a text that is read by position
PART = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"  # a number of at most 255
HINTS = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|credit|pay", "phone": "tel|phone|call|fax|mobile"}
FEATURES = ["kind", "length", "digits", "groups", "longest", "dots", "spaces", "hyphens", "brackets", "luhn", "parts", "hint", "other_hint", "joined", "tail"]


def steps(values: Column) -> Column:
    """The powers of two below the length of an array."""
    return F.filter(F.array(*(F.lit(1 << b) for b in range(31))), lambda step: step < F.size(values))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value merged with all values before it; every pass doubles how far back it reaches."""
    return let(values, lambda v: F.aggregate(steps(v), v, lambda acc, step: F.transform(
        acc, lambda x, i: F.coalesce(merge(x, F.get(acc, i - step)), x))))


def pieces_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def between(pieces: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` to ``end`` of a text in pieces, read without passing over what stands before them."""
    first = F.floor(start / PIECE).cast("int")
    own = F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1)
    return F.substring(F.array_join(own, ""), start - first * PIECE + 1, end - start)


def located(text: Column, pattern: str, possible: Column) -> Column:
    """Array of (start, end, found) for all matches, in code points, end exclusive."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    ends = lambda hits: let(gaps, lambda gap: running(F.transform(hits, lambda hit, i: F.get(gap, i) + F.length(hit)), lambda a, b: a + b))
    placed = lambda hits: let(ends(hits), lambda end: F.transform(hits, lambda hit, i: F.struct(
        (F.get(end, i) - F.length(hit)).alias("start"), F.get(end, i).alias("end"), hit.alias("found"))))
    return F.coalesce(F.when(possible, let(found, lambda hits: F.when(F.size(hits) > 0, placed(hits)))),
                      F.array().cast("array<struct<start:int,end:int,found:string>>"))


def apart_from(spans: Column, use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``use(apart)``, where ``apart(p)`` tells whether ``p`` overlaps none of ``spans``, which are in order.

    Of the spans that start before ``p`` ends, found by bisection, none may end after ``p`` starts.
    """
    def prepared(known: Column) -> Column:
        earlier = lambda p: F.aggregate(known["steps"], F.lit(0), lambda n, step: F.when(
            F.get(spans, n + step - 1)["start"] < p["end"], n + step).otherwise(n))
        return use(lambda p: F.coalesce(F.get(known["ends"], earlier(p) - 1) <= p["start"], F.lit(True)))

    return let(F.struct(running(F.transform(spans, lambda s: s["end"]), F.greatest).alias("ends"),
                        F.reverse(F.array_append(steps(spans), F.lit(1))).alias("steps")), prepared)


def digits(found: Column) -> Column:
    return F.translate(found, " ().+-", "")


def checked(text: Column) -> Column:
    """Array of (start, kind, end) of the spans that pattern and check agree on, in order; ``kind`` is its place in KINDS."""
    count = lambda s: F.length(digits(s))
    right = {"email": lambda s: F.lit(True), "ip": lambda s: s.rlike(rf"^{PART}(\.{PART}){{3}}$"),
             "card": lambda s: count(s).between(14, 19) & F.call_function("luhn_check", digits(s)), "phone": lambda s: count(s).between(10, 15)}
    has_digits = text.rlike("[0-9]")
    possible = {"email": F.contains(text, F.lit("@")), "ip": has_digits, "card": has_digits, "phone": F.contains(text, F.lit("+"))}
    spans = [F.transform(F.filter(located(text, PATTERNS[k], possible[k]), lambda s: right[k](s["found"])),
                         lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"), s["end"].alias("end")))
             for i, k in enumerate(KINDS)]
    return F.array_sort(F.concat(*spans))


def proposed(text: Column) -> Column:
    """Array of (start, kind, end, features...) of all proposals."""
    numbers = located(text, PROPOSALS["number"], text.rlike("[0-9]"))
    addresses = located(text, PROPOSALS["address"], F.contains(text, F.lit("@")) | F.contains(text, F.lit("at]")) | F.contains(text, F.lit("at)")))

    def described(pieces: Column, span: Column, kind: int) -> Column:
        found = span["found"]
        before = F.lower(between(pieces, F.greatest(span["start"] - 24, F.lit(0)), span["start"]))
        count = lambda signs: (F.length(found) - F.length(F.translate(found, signs, ""))).cast("int")
        groups = F.filter(F.split(found, "[^0-9]+"), lambda g: g != "")
        values = {"kind": F.lit(kind), "length": F.length(found), "digits": count("0123456789"), "groups": F.size(groups),
                  "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), "dots": count("."), "spaces": count(" "),
                  "hyphens": count("-"), "brackets": count("()[]"), "luhn": F.call_function("luhn_check", digits(found)).cast("int"),
                  "parts": found.rlike(r"(@|at[\])] ?)[^.@]+\." if kind == 0 else rf"^{PART}([^0-9]+{PART}){{3}}$").cast("int"), "hint": before.rlike(HINTS[KINDS[kind]]).cast("int"),
                  "other_hint": before.rlike("|".join(h for k, h in HINTS.items() if k != KINDS[kind])).cast("int"),
                  "joined": between(pieces, span["end"], span["end"] + 1).rlike("[A-Za-z0-9]").cast("int"),
                  "tail": found.rlike("[0-9]{3}[ ).-]{1,2}[0-9]{4}$").cast("int")}
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), *(F.coalesce(values[f], F.lit(0)).cast("int").alias(f) for f in FEATURES))

    return let(F.struct(addresses.alias("addresses"), numbers.alias("numbers"), pieces_of(text).alias("pieces")), lambda t: F.concat(
        F.transform(t["addresses"], lambda s: described(t["pieces"], s, 0)),
        *(F.transform(t["numbers"], lambda s: described(t["pieces"], s, k)) for k in (1, 2, 3))))


def possible(p: Column) -> Column:
    """Whether a proposal keeps the rule of its kind: a domain with a dot, numbers of at most 255, a card's check digit, a phone's length."""
    return (F.when(p["kind"] == 2, p["digits"].between(14, 19) & (p["luhn"] == 1)).when(p["kind"] == 3, p["digits"].between(10, 15))
            .otherwise(p["parts"] == 1))


def rewritten(text: Column, sure: Column) -> Column:
    """Array of (text, kind, start, end): each checked span in forms that the patterns miss, with the words around it."""
    fours = lambda found, sign: F.regexp_replace(digits(found), "([0-9]{4})(?=[0-9])", f"$1{sign}")
    forms = lambda kind, found: (
        F.when(kind == 0, F.array(F.replace(found, F.lit("@"), F.lit(" [at] ")), F.replace(found, F.lit("@"), F.lit("(at)"))))
        .when(kind == 1, F.array(F.translate(found, ".", "-")))
        .when(kind == 2, F.array(fours(found, "."), fours(found, "  ")))
        .otherwise(F.array(F.translate(found, "+", ""), F.translate(found, " -+", ".."), digits(found),
                           F.regexp_replace(found, r"^\+([0-9]{1,3}[ .-]+)?", ""))))

    def passages(pieces: Column, s: Column) -> Column:
        before = between(pieces, F.greatest(s["start"] - 30, F.lit(0)), s["start"])
        after = between(pieces, s["end"], s["end"] + 10)
        return F.transform(forms(s["kind"], between(pieces, s["start"], s["end"])), lambda form: F.struct(
            F.concat(before, form, after).alias("text"), s["kind"].alias("kind"), F.length(before).alias("start"),
            (F.length(before) + F.length(form)).alias("end")))

    return let(pieces_of(text), lambda pieces: F.flatten(F.transform(sure, lambda s: passages(pieces, s))))


def examples(docs: DataFrame, text: str) -> DataFrame:
    """Features and label of proposals known to be right (1) or wrong (0).

    Right is what covers a rewritten span and has its kind; other readings of it are
    wrong.  So are proposals that no checked span touches, except those that may well
    be right: they keep the rule of their kind, and that rule is strict, a word before
    them names the kind, or they end like a phone number.  These are left out.
    """
    rows = (docs.select(F.col(text).alias("text")).filter(F.col("text").rlike(r"[0-9@]|at[\])]"))
            .withColumn("sure", checked(F.col("text"))))
    touches = lambda s, p: (s["start"] < p["end"]) & (p["start"] < s["end"])
    unclear = lambda p: possible(p) & (p["kind"].isin(0, 2) | (p["hint"] == 1) | ((p["kind"] == 3) & (p["tail"] == 1)))
    right = lambda made, p: possible(p) & (p["kind"] == made["kind"]) & (p["start"] == made["start"]) & (p["end"] == made["end"])
    labelled = lambda p, label: F.struct(*(p[f].alias(f) for f in FEATURES), label.cast("int").alias("label"))
    wrong = apart_from(F.col("sure"), lambda apart: F.transform(
        F.filter(proposed(F.col("text")), lambda p: ~unclear(p) & apart(p)), lambda p: labelled(p, F.lit(0))))
    remade = F.flatten(F.transform(rewritten(F.col("text"), F.col("sure")), lambda made: F.transform(
        F.filter(proposed(made["text"]), lambda p: touches(made, p)), lambda p: labelled(p, right(made, p)))))
    return rows.select(F.explode(F.concat(wrong, remade)).alias("p")).select("p.*")


@dataclass
class PiiModel:
    """Boosted trees as nested (feature, limit, left, right) or a leaf's value, their weights, and each kind's threshold."""

    trees: list
    weights: list[float]
    thresholds: dict[int, float]

    def score(self, span: Column) -> Column:
        """Chance that a proposal is right."""
        def branch(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, left, right = node
            return F.when(span[feature] <= limit, branch(left)).otherwise(branch(right))

        total = reduce(lambda a, b: a + b, (w * branch(t) for w, t in zip(self.weights, self.trees)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))


def fit(docs: DataFrame, text: str = "text", key: str = "doc_id", *, sample: int = 20_000, precision: float = 0.99,
        trees: int = 8, depth: int = 4) -> PiiModel:
    """Trees that learn from ``examples`` in about ``sample`` documents, chosen by a hash of their key.

    All documents set the thresholds: per kind the lowest score, of at least a half,
    from which on at least ``precision`` of the possible proposals are right.  A kind
    without one adds nothing.
    """
    share = min(1.0, sample / max(1, docs.count()))
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000))
    train = cut(examples(docs.filter(place < int(share * 1_000_000)), text))
    if train.select("label").distinct().count() < 2:
        return PiiModel([], [], {})
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, stepSize=0.3).fit(table)

    def nested(node):
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        split = node.split()
        return FEATURES[split.featureIndex()], float(split.threshold()), nested(node.leftChild()), nested(node.rightChild())

    model = PiiModel([nested(t._java_obj.rootNode()) if hasattr(t, "_java_obj") else nested(t._call_java("rootNode")) for t in fitted.trees],
                     list(fitted.treeWeights), {})
    # One row for each kind and hundredth of score.
    scored = (examples(docs, text).filter(possible(F.struct(*FEATURES))).groupBy("kind", F.floor(100 * model.score(F.struct(*FEATURES))).alias("score"))
              .agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy("kind", F.desc("score")).collect())
    for kind in range(len(KINDS)):
        right = n = 0
        for row in (r for r in scored if r["kind"] == kind):
            right, n = right + row["right"], n + row["n"]
            if row["score"] < 50 or right < precision * n:
                break
            model.thresholds[kind] = row["score"] / 100
    return model


def spans(text: Column, sure: Column, model: PiiModel) -> Column:
    """Array of (start, kind, end): the checked spans ``sure`` and the selected proposals that overlap none of them.

    Of overlapping proposals the likeliest stays.
    """
    if not model.thresholds:
        return sure
    limit = lambda p: reduce(lambda rest, k: F.when(p["kind"] == k, model.thresholds[k]).otherwise(rest), model.thresholds, F.lit(2.0))
    free = apart_from(sure, lambda apart: F.filter(proposed(text), lambda p: possible(p) & apart(p)))
    scored = F.filter(F.transform(free, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end"),
                                                           model.score(p).alias("score"), limit(p).alias("limit"))), lambda p: p["score"] >= p["limit"])
    apart = lambda a, b: (a["end"] <= b["start"]) | (b["end"] <= a["start"])
    likeliest = lambda group: F.aggregate(
        F.array_sort(F.transform(group, lambda p: F.struct((-p["score"]).alias("rank"), p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))),
        F.array().cast("array<struct<start:int,kind:int,end:int>>"), lambda out, p: F.when(F.forall(out, lambda s: apart(s, p)), F.array_append(
            out, F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))).otherwise(out))
    kept = F.flatten(F.transform(touching(F.array_sort(scored)), likeliest))
    return F.array_sort(F.concat(sure, kept))


def touching(spans: Column) -> Column:
    """The spans, which are in order, as groups; spans of different groups do not overlap."""
    firsts = lambda all_spans, ends: F.filter(F.transform(all_spans, lambda s, i: F.when((i == 0) | (F.get(ends, i - 1) <= s["start"]), i)),
                                              lambda i: i.isNotNull())
    cut_at = lambda all_spans, starts: F.transform(starts, lambda start, i: F.slice(
        all_spans, start + 1, F.coalesce(F.get(starts, i + 1), F.size(all_spans)) - start))
    return let(spans, lambda s: let(running(F.transform(s, lambda x: x["end"]), F.greatest),
                                    lambda ends: let(firsts(s, ends), lambda starts: cut_at(s, starts))))


def as_text(found: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, found: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans are replaced together.  Null stays null."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    done = lambda ends, i: F.coalesce(F.get(ends, i - 1), F.lit(0))
    replaced = lambda pieces, ends: F.concat(
        F.array_join(F.transform(found, lambda s, i: F.when(s["start"] < done(ends, i), "").otherwise(
            F.concat(between(pieces, done(ends, i), s["start"]), F.get(names, s["kind"])))), ""),
        between(pieces, done(ends, F.size(ends)), F.length(text)))
    return F.when(F.size(found) == 0, text).otherwise(let(pieces_of(text), lambda pieces: let(
        running(F.transform(found, lambda s: s["end"]), F.greatest), lambda ends: replaced(pieces, ends))))


def redact(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind.

    Spans are columns of their own on the way: as one expression they would nest too deeply for the analyzer.
    """
    sure, found = (f"{name}_{uuid.uuid4().hex}" for name in ("sure", "found"))
    return (docs.withColumn(sure, checked(F.col(text))).withColumn(found, spans(F.col(text), F.col(sure), model))
            .withColumn(text, redacted(F.col(text), F.col(found))).drop(sure, found))
