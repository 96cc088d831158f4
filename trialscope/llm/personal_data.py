"""Find personal data by weak supervision, in DataFrame functions only.

Exact patterns settle the plain cases.  Looser patterns propose further spans,
on which three labelers vote: the span's form, a gazetteer of known prefixes and
endings, and the words around it.  Expectation-maximisation estimates how far
each labeler can be trusted; a logistic classifier trained on the result decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.storage import saved

LOCAL, LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# A part of an address, 0 to 255.
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT_CHARS = 40
# Logarithm of the odds from which a proposed span counts: split votes do not.
LEAST_ODDS = log(1.5)


@dataclass(frozen=True)
class Kind:
    """Patterns of one kind of data: ``exact`` spans count if they are ``valid``
    (a pattern, with the number of digits and the check digit for cards);
    ``loose`` ones are put to the vote."""

    exact: str
    digits: tuple[int, int] | None
    valid: str
    loose: str
    form: str
    known: str
    near: str


# Possessive quantifiers and the look-behinds keep every search linear: a match
# can only begin where a run of its characters does, or where the last one ended.
KINDS = {
    "email": Kind(
        exact=rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{LABEL}++(?:\.{LABEL}++)++",
        digits=None,
        valid="",
        loose=rf"(?i)(?<!{LOCAL}){LOCAL}++ ?[\[(<{{] ?(?:at|@) ?[\])>}}] ?{LABEL}++"
        rf"(?:(?:\.| ?[\[(<{{] ?(?:dot|\.) ?[\])>}}] ?){LABEL}++)++",
        form=r"(?i)^[a-z0-9][a-z0-9._%+-]* ?.{1,6}[a-z0-9]",
        known=r"(?i)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|example|test)$",
        near=r"(?i)\b(?:e-?mail|mail|contact|write|reach|kontakt|courriel|correo)\b",
    ),
    "ip": Kind(
        exact=r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        digits=None,
        valid=rf"^{OCTET}(?:\.{OCTET}){{3}}$",
        loose=r"(?i)(?<![0-9a-f:.])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-f:.])",
        form=r"(?i)[a-f]",
        known=r"(?i)^(?:2[0-9a-f]{3}|3[0-9a-f]{3}|f[cde][0-9a-f]{2}|0{1,4}):",
        near=r"(?i)\b(?:ip|ipv6|host|server|address|adresse|dirección|login|from)\b",
    ),
    "card": Kind(
        exact=r"(?<![0-9]|[0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
        digits=(14, 19),
        valid="",
        loose=r"(?<![0-9])(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5})(?![0-9])",
        form="",
        known=r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        near=r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment|karte|carte|tarjeta)\b",
    ),
    "phone": Kind(
        exact=r"\+[0-9][\x20().0-9-]+[0-9]",
        digits=(10, 15),
        valid="",
        loose=r"(?<![0-9+(.-])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)[\x20.-]?|[0-9]{3}[.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        form=r"^\+",
        known=r"^\+(?:1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
        near=r"(?i)\b(?:call|phone|telephone|tel|mobile|cell|fax|telefon|téléphone|teléfono)\b",
    ),
}
LABELERS = ("form", "known", "near")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _checks(value: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        own = F.substring(digits, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, own).otherwise(own * 2 - F.when(own > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches as structs of ``start``, ``end`` (in characters, exclusive) and ``value``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text between the matches gives their places.
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        own = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(own)).alias("spans"))

    placed = F.aggregate(
        F.slice(pairs, F.lit(1), F.size(found)), F.struct(F.lit(0).alias("at"), empty.alias("spans")), place
    )["spans"]
    return F.when(F.size(found) > 0, placed).otherwise(empty)


def exact_spans(text: Column, name: str) -> Column:
    """Valid spans of the exact pattern of a kind."""
    kind = KINDS[name]

    def holds(span: Column) -> Column:
        right = F.lit(True)
        if kind.digits:
            right &= F.length(_digits(span["value"])).between(*kind.digits)
        if kind.valid:
            right &= span["value"].rlike(kind.valid)
        return right & _checks(span["value"]) if name == "card" else right

    return F.filter(matches(text, kind.exact), holds)


def _votes(text: Column, name: str, span: Column) -> Column:
    """Votes of the labelers: 0 against, 1 for, 2 abstains, as one number."""
    kind = KINDS[name]
    form = _checks(span["value"]) if name == "card" else span["value"].rlike(kind.form)
    before = F.substring(text, F.greatest(span["start"] + 1 - CONTEXT_CHARS, F.lit(1)), F.least(span["start"], F.lit(CONTEXT_CHARS)))
    after = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
    near = F.when(F.concat_ws(" ", before, after).rlike(kind.near), 1).otherwise(2)
    return form.cast("int") * 9 + span["value"].rlike(kind.known).cast("int") * 3 + near


def _split(votes: int) -> tuple[int, int, int]:
    return votes // 9, votes // 3 % 3, votes % 3


def estimate(counts: dict[int, int], steps: int = 50) -> dict[int, float]:
    """Chance that spans with these votes are personal data, by
    expectation-maximisation over the labelers' reliabilities."""
    # Priors worth a few spans: half are right, and labelers mostly are.
    share, right = 0.5, [[0.3, 0.7] for _ in LABELERS]
    chance = dict.fromkeys(counts, 0.5)
    for _ in range(steps):
        for votes in counts:
            odds = log(share / (1 - share))
            for own, (false_for, true_for) in zip(_split(votes), right, strict=True):
                if own < 2:
                    odds += log(true_for / false_for) if own else log((1 - true_for) / (1 - false_for))
            chance[votes] = 1 / (1 + exp(-odds))
        total = sum(counts.values())
        share = (sum(n * chance[v] for v, n in counts.items()) + 5) / (total + 10)
        for i, rates in enumerate(right):
            for truth in (0, 1):
                weight = {v: n * (chance[v] if truth else 1 - chance[v]) for v, n in counts.items() if _split(v)[i] < 2}
                agreed = sum(w for v, w in weight.items() if _split(v)[i])
                rates[truth] = (agreed + (7 if truth else 3)) / (sum(weight.values()) + 10)
    return chance


def train(counts: dict[int, int], steps: int = 400) -> list[float]:
    """Logistic weights of a constant and each labeler's vote (for 1, against
    -1), fitted to the estimated chances."""
    chance, weights, total = estimate(counts), [0.0] * (1 + len(LABELERS)), max(1, sum(counts.values()))
    for _ in range(steps):
        slopes = [0.01 * w for w in weights]
        for votes, n in counts.items():
            given = [1, *((-1, 1, 0)[x] for x in _split(votes))]
            error = 1 / (1 + exp(-sum(w * x for w, x in zip(weights, given, strict=True)))) - chance[votes]
            slopes = [s + error * x * n / total for s, x in zip(slopes, given, strict=True)]
        weights = [w - s for w, s in zip(weights, slopes, strict=True)]
    return weights


def _accepted(weights: list[float]) -> list[int]:
    given = {v: [1, *((-1, 1, 0)[x] for x in _split(v))] for v in (9 * a + 3 * b + c for a, b, c in product((0, 1), (0, 1), (1, 2)))}
    return [v for v, xs in given.items() if sum(w * x for w, x in zip(weights, xs, strict=True)) > LEAST_ODDS]


def _overlaps(span: Column, others: Iterable[Column]) -> Column:
    return F.exists(F.concat(*others), lambda x: (x["start"] < span["end"]) & (x["end"] > span["start"]))


def find(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Personal data in each whole ``text``.

    Returns the columns ``keep`` of ``docs`` with ``exact`` and ``spans``: arrays
    of ``start``, ``place`` (of the kind in ``KINDS``) and ``end``, in order.
    ``exact`` has the valid matches of the exact patterns; ``spans`` adds those
    that the classifier accepts.  A null text is empty and gives empty arrays.
    Columns of ``docs`` with these two names are not kept.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [F.col(f"`{c}`") for c in keep if c not in ("exact", "spans")]
    rows = docs.select(*kept, text.alias("__text"), *(exact_spans(text, k).alias(f"__exact_{k}") for k in KINDS))
    exact = [F.col(f"__exact_{k}") for k in KINDS]

    def proposed(name: str) -> Column:
        free = F.filter(matches(F.col("__text"), KINDS[name].loose), lambda x: ~_overlaps(x, exact))
        return F.transform(
            free, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), _votes(F.col("__text"), name, x).alias("votes"))
        )

    rows = saved(rows.select(*kept, *exact, *(proposed(k).alias(f"__loose_{k}") for k in KINDS)), "personal_data")
    accepted = {}
    for name in KINDS:
        votes = rows.select(F.explode(f"__loose_{name}.votes").alias("votes")).groupBy("votes").count()
        accepted[name] = _accepted(train({r["votes"]: r["count"] for r in votes.collect()}))

    def placed(spans: Column, place: int) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(place).alias("place"), x["end"].alias("end")))

    def voted_for(name: str) -> Column:
        return F.filter(f"__loose_{name}", lambda x: x["votes"].isin(accepted[name]))

    plain = [placed(F.col(f"__exact_{k}"), i) for i, k in enumerate(KINDS)]
    added = [placed(voted_for(k), i) for i, k in enumerate(KINDS)]
    return rows.select(
        *kept, F.array_sort(F.concat(*plain)).alias("exact"), F.array_sort(F.concat(*plain, *added)).alias("spans")
    )


def count_of(spans: Column, name: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda x: x["place"] == list(KINDS).index(name))).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["place"]), x["start"], x["end"])), ","
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def replace(state: Column, x: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        after = F.struct(x["end"].alias("at"), F.concat(state["done"], gap, F.get(names, x["place"])).alias("done"))
        return F.when(x["start"] >= state["at"], after).otherwise(state)

    state = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), replace)
    rest = F.substring(text, state["at"] + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(state["done"], rest)).otherwise(text)
