"""Spans of personal data: patterns, word lists and context vote, and a classifier learns from their votes."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatplan.llm.rows import materialize, require

KINDS = ["email", "ip", "card", "phone", "secret"]
# Matches that are gathered at a time.
BLOCK = 256
# Marks around matches, and what stands for them if a text holds them itself.
OPEN, CLOSE, OTHER = "\x01", "\x02", "\x03"
# Each repetition is possessive, so that long runs need neither retries nor a
# deep stack; a lookbehind keeps the search from starting inside a run.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Other ways to write the same: spelled-out addresses, IPv6, numbers in groups.
LOOSE = {
    "email": r"(?i)(?<![\w.])[a-z0-9][\w.%+-]{0,63}+ ?(?:\(at\)|\[at\]|\{at\}) ?[a-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]++)++",
    "ip": r"(?i)(?<![0-9a-f:.])(?:[0-9a-f]{1,4}+:){7}[0-9a-f]{1,4}+(?![0-9a-f:])",
    "card": r"(?<![0-9.-])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9.-])",
    "phone": r"(?<![\w+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
    # Keys and tokens: long runs with letters and digits.
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{20,}+",
}
NEEDS = {"email": "@", "phone": "+"}
# What stands right before a secret that is given a name. No pattern for secrets is strict by itself.
ASSIGNED = r"""(?i)(?:token|secret|passw(?:or)?d|key|credentials?|bearer|authorization)["']?\s*(?:[:=]|=>|\s)\s*["']?$"""
# Lists: ends of domains, first digits of card issuers, first digits of area codes, beginnings and forms of keys.
KNOWN = {
    "email": r"(?i)(?:\.|dot\)|dot\]) ?(?:com|org|net|edu|gov|info|io|co|de|fr|es|uk|eu|us|ca|ch|at|it|nl)$",
    "ip": r"(?i)^(?:(?!0|127\.|255\.)[0-9]+\.|[23][0-9a-f]{3}:)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+|\(?[2-9])",
    "secret": r"^(?:AKIA|ASIA|AIza|gh[a-z]_|github_pat_|glpat-|sk[-_]|[rp]k_|xox[a-z]-|eyJ)|^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$",
}
CONTEXT = {
    "email": r"(?i)mail|contact|write|reach|kontakt|correo|courriel",
    "ip": r"(?i)\bip\b|address|server|host|login|adresse",
    "card": r"(?i)card|visa|master|amex|credit|karte|carte|tarjeta",
    "phone": r"(?i)phone|call|\btel|mobile|fax|cell|telefon|t[ée]l[ée]fono",
    "secret": r"(?i)token|secret|passw|\bpwd|key|bearer|auth|credential|login",
}
VOTES = ["strict", "known", "context"]
# A span that no strict pattern found needs this probability.
THRESHOLD = 0.9


def find_all(text: Column, pattern: str) -> Column:
    """All matches of a Java pattern, left to right: start, end (code points, end exclusive), match, and 30 characters before.

    A growing array is copied with every match, so matches are gathered in
    blocks of ``BLOCK``, which are then moved to their places.
    """
    pieces = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{OPEN}$0{CLOSE}")), OPEN)
    none = F.array().cast("array<struct<start: int, end: int, match: string, before: string>>")

    def add(state: Column, piece: Column) -> Column:
        match = F.substring_index(piece, CLOSE, 1)
        end = state["at"] + F.length(match)
        found = F.struct(state["at"].alias("start"), end.alias("end"), match.alias("match"), state["before"].alias("before"))
        return F.struct(
            (state["at"] + F.length(piece) - 1).alias("at"),
            F.right(piece, F.lit(30)).alias("before"),
            F.concat(state["found"], F.array(found)).alias("found"),
        )

    def gather(all_pieces: Column) -> Column:
        def of_block(number: Column) -> Column:
            before = F.right(F.element_at(all_pieces, (number * BLOCK + 1).cast("int")), F.lit(30))
            start = F.struct(F.lit(0).alias("at"), before.alias("before"), none.alias("found"))
            return F.aggregate(F.slice(all_pieces, number * BLOCK + 2, F.lit(BLOCK)), start, add)

        last = F.floor((F.size(all_pieces) - 2) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), of_block)

    def place(all_blocks: Column, first: Column) -> Column:
        ends = F.aggregate(all_blocks, F.array(first), lambda sums, b: F.concat(sums, F.array(F.element_at(sums, -1) + b["at"])))
        move = lambda b, by: F.transform(
            b["found"], lambda x: F.struct((x["start"] + by).alias("start"), (x["end"] + by).alias("end"), x["match"].alias("match"), x["before"].alias("before"))
        )
        return F.flatten(F.zip_with(all_blocks, F.slice(ends, 1, F.size(all_blocks)), move))

    # Each step is named by a lambda over an array of one, so that it is worked out once.
    once = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    found = once(pieces, lambda p: F.when(F.size(p) > 1, once(gather(p), lambda b: place(b, F.length(F.element_at(p, 1))))))
    return F.coalesce(found, none)


def _luhn(digits: Column) -> Column:
    """True if the check digit is right: from the right, every second digit counts double, less 9 if over 9."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _small(part: Column) -> Column:
    plain = F.regexp_replace(part, "^0+", "")
    return (F.length(plain) < 3) | (F.length(plain) == 3) & (plain <= "255")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, "\\."), _small),
    "card": lambda m: F.when(F.length(_digits(m)).between(14, 19), _luhn(_digits(m))).otherwise(False),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def _spans(text: Column, kind: str, strict: bool) -> Column:
    """Spans of one kind with the votes on them; a strict pattern's matches must be valid."""
    found = find_all(text, (STRICT if strict else LOOSE)[kind])
    if strict:
        found = F.filter(found, lambda x: VALID[kind](x["match"]))
    vote = lambda yes: F.when(yes, 1).otherwise(0)
    spans = F.transform(
        found,
        lambda x: F.struct(
            x["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            x["end"].alias("end"),
            (vote(x["before"].rlike(ASSIGNED)) if kind == "secret" else F.lit(int(strict))).alias("strict"),
            vote(x["match"].rlike(KNOWN[kind])).alias("known"),
            vote(x["before"].rlike(CONTEXT[kind])).alias("context"),
            F.least(F.floor((x["end"] - x["start"]) / 8), F.lit(5)).cast("int").alias("length"),
        ),
    )
    none = F.array().cast("array<struct<start: int, kind: int, end: int, strict: int, known: int, context: int, length: int>>")
    needed = F.contains(text, F.lit(NEEDS[kind])) if strict and kind in NEEDS else text.rlike("[0-9]|(?i)[(\\[{]at[)\\]}]")
    return F.when(needed, spans).otherwise(none)


def estimate_reliability(patterns: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span is real for each pattern of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth. The first guess trusts
    the strict pattern; then each labeler's rates of votes on real and on other
    spans and the probabilities are estimated in turns.
    """
    real = {v: 0.95 if v[0] else 0.2 + 0.2 * sum(v) for v, _ in patterns}
    for _ in range(rounds):
        yes, no = (sum(n * p(real[v]) for v, n in patterns) for p in (lambda r: r, lambda r: 1 - r))
        rate = lambda i, p, total: (sum(n * p(real[v]) for v, n in patterns if v[i]) + 1) / (total + 2)
        on_real = [rate(i, lambda r: r, yes) for i in range(len(VOTES))]
        on_other = [rate(i, lambda r: 1 - r, no) for i in range(len(VOTES))]
        for v, _ in patterns:
            odds = math.log((yes + 1) / (no + 1))
            odds += sum(math.log(a / b) if x else math.log((1 - a) / (1 - b)) for x, a, b in zip(v, on_real, on_other))
            real[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return real


def train_classifier(counts: list[tuple]) -> dict[int, list[float]]:
    """Weights of a naive Bayes classifier for spans of each kind: prior, three votes and the length.

    ``counts`` has (kind, strict, known, context, length, n). The labels are the
    probabilities that ``estimate_reliability`` gives.
    """
    out = {}
    for kind in range(len(KINDS)):
        rows = [r for r in counts if r[0] == kind]
        votes: dict[tuple[int, ...], float] = {}
        for r in rows:
            votes[tuple(r[1:4])] = votes.get(tuple(r[1:4]), 0) + r[5]
        real = estimate_reliability(list(votes.items())) if votes else {}
        total = [1.0, 1.0]
        seen = [[[1.0, 1.0] for _ in range(6)] for _ in range(4)]
        for r in rows:
            p = real[tuple(r[1:4])]
            for side, share in enumerate((1 - p, p)):
                total[side] += r[5] * share
                for feature, value in enumerate(r[1:5]):
                    seen[feature][value][side] += r[5] * share
        ratio = lambda pair: math.log(pair[1] / total[1]) - math.log(pair[0] / total[0])
        # The strict pattern only decides on what it finds itself, which always stays.
        out[kind] = [math.log(total[1] / total[0]), *[ratio(pair) for feature in seen[1:] for pair in feature]]
    return out


def find_personal_data(df: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the spans of personal data in each whole text.

    ``base``: e-mail addresses, IPv4 addresses, card numbers with a right check
    digit and international phone numbers. ``spans``: these and what the
    classifier adds, keys and tokens among them; none of them overlaps a base span. Both are arrays of (start, kind, end)
    in order; ``kind`` is a place in ``KINDS``. NULL is an empty text; texts
    without spans have empty arrays; repeated rows are read each for itself.

    Only counts of vote patterns, a few hundred rows, come to the driver.
    """
    require(df, text, *keep)
    names = [f"k{i}" for i in range(len(keep))]
    clean = F.translate(F.coalesce(F.col(text), F.lit("")), OPEN + CLOSE, OTHER + OTHER)
    rows = df.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], clean.alias("text"))
    both = {
        name: F.array_sort(F.concat(*[_spans(F.col("text"), k, strict) for k in (STRICT if strict else LOOSE)]))
        for name, strict in (("base", True), ("more", False))
    }
    found = materialize(rows.select(*names, *[c.alias(n) for n, c in both.items()]))
    apart = F.filter("more", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    found = found.withColumn("more", apart)
    features = ["kind", *VOTES, "length"]
    counts = found.select(F.inline(F.concat("base", "more"))).groupBy(*features).count().collect()
    weights = train_classifier([tuple(r) for r in counts])

    def likely(x: Column) -> Column:
        table = F.element_at(F.lit([weights[k] for k in range(len(KINDS))]), x["kind"] + 1)
        at = lambda i: F.element_at(table, i + 1)
        return at(F.lit(0)) + at(1 + x["known"]) + at(7 + x["context"]) + at(13 + x["length"]) >= math.log(THRESHOLD / (1 - THRESHOLD))

    place = lambda spans: F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return found.select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)],
        place("base").alias("base"),
        F.array_sort(place(F.concat("base", F.filter("more", likely)))).alias("spans"),
    )


def spans_as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kind = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kind(x), x["start"], x["end"])), ",")
