"""Quality verdicts by weak supervision: rules vote, and their agreement tells how far to trust them.

Every rule votes good (1) or bad (-1) on a document, or abstains (0). Expectation-maximisation
estimates each rule's accuracy from how the rules agree over the whole corpus, without labels, and a
document is kept if its posterior probability of being good is high enough. One odd measure thus
no longer rejects a document that all other rules vouch for.

All measures are SQL expressions inside one scan of the texts. The estimation needs only the
number of documents per combination of votes, a table whose size the number of rules bounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrec.llm.common import SPACE

#: Words of a window that counts as repeated if it occurs twice in a text.
WINDOW = 8
#: Votes by name: when a document looks good, and when it looks bad. Most rules only accuse.
RULES = {
    "symbols": ("n_symbols * 200 <= n_words", "n_symbols * 10 > n_words"),
    "capitals": ("false", "n_capitals * 2 > word_chars"),
    "repeats": ("false", "n_repeat_words * 5 > n_words"),
    "exclamations": ("false", "n_exclamations * 5 > n_words"),
    "short_words": ("n_short_words * 6 > n_words", "n_short_words * 12 < n_words"),
    "word_length": ("false", "word_chars not between 2 * n_words and 15 * n_words"),
    "lines": ("false", "n_dup_lines >= 3 and n_dup_lines * 10 > 3 * n_lines"),
}
#: The most good documents that a rule may be thought to accuse.
FALSE_ALARMS = 0.02
KEEP_FROM = 0.5
_MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations",
    "n_short_words",
]


def _left(text: str, dropped: str) -> str:
    """Code points that remain of a text without the runs that match ``dropped``."""
    return f"cast(length(regexp_replace({text}, r'{dropped}', '')) as bigint)"


def add_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add each text's measures, as bigint columns; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those that equal an earlier line), ``n_repeat_words`` (words in
    windows of eight words that occur twice or more), ``n_capitals``, ``n_exclamations`` and
    ``n_short_words`` (up to three characters). Columns of these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in _MEASURES]
    texts = docs.select(*kept, F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("_text"))
    parts = texts.select(
        *kept,
        F.array_remove(F.split("_text", SPACE), "").alias("_words"),
        F.expr(r"filter(split(_text, '\n'), x -> x rlike r'[^\x20\x09-\x0D]')").alias("_lines"),
        F.expr(_left("_text", SPACE)).alias("word_chars"),
        F.expr(_left("_text", "[^#*$%&|<>]+")).alias("n_symbols"),
        F.expr(_left("_text", r"\P{Lu}+")).alias("n_capitals"),
        F.expr(_left("_text", "[^!]+")).alias("n_exclamations"),
    )
    windows = parts.select(
        "*",
        F.expr(
            f"if(size(_words) < {WINDOW}, array(), transform(sequence(1, size(_words) - {WINDOW - 1}),"
            f" i -> xxhash64(slice(_words, i, {WINDOW}))))"
        ).alias("_windows"),
    )
    # Only texts with a repeated window have theirs sorted, which brings equal ones together.
    ordered = windows.select(
        "*",
        F.expr(
            "if(size(array_distinct(_windows)) = size(_windows), null,"
            " sort_array(transform(_windows, (h, i) -> struct(h as h, i as i))))"
        ).alias("_sorted"),
    )
    repeated = ordered.select(
        "*",
        F.expr(
            "if(_sorted is null, null, sort_array(filter(transform(_sorted, (x, k) ->"
            " if(coalesce(get(_sorted, k - 1).h = x.h, false) or coalesce(get(_sorted, k + 1).h = x.h, false), x.i, null)),"
            " p -> p is not null)))"
        ).alias("_places"),
    )
    covered = (
        f"aggregate(_places, struct(-{WINDOW} as last, 0L as n),"
        f" (a, p) -> struct(p as last, a.n + least({WINDOW}, p - a.last) as n), a -> a.n)"
    )
    measures = {
        "n_words": "size(_words)",
        "word_chars": "word_chars",
        "n_symbols": "n_symbols",
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": f"coalesce({covered}, 0L)",
        "n_capitals": "n_capitals",
        "n_exclamations": "n_exclamations",
        "n_short_words": "size(filter(_words, w -> length(w) <= 3))",
    }
    # Filters on the measures cannot move below a generator, so each is computed once.
    fields = ", ".join(f"'{name}', cast({sql} as bigint)" for name, sql in measures.items())
    return repeated.select(*kept, F.expr(f"inline_outer(array(named_struct({fields})))"))


def base_failed() -> Column:
    """Too short, or more than 30 % repeated words: no vote can save such a document."""
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")


def _vote(name: str) -> Column:
    good, bad = RULES[name]
    return F.expr(f"case when {bad} then -1 when {good} then 1 else 0 end")


@dataclass(frozen=True)
class RuleModel:
    """How often documents are good, and how often each rule casts each vote on good and bad ones."""

    prior: float
    votes: dict[str, dict[int, tuple[float, float]]]

    def posterior(self) -> Column:
        """The probability that a document with measures is good."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, chances in self.votes.items():
            weights = {vote: math.log(good / bad) for vote, (good, bad) in chances.items()}
            vote = _vote(name)
            odds = odds + F.when(vote > 0, weights[1]).when(vote < 0, weights[-1]).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    def kept(self) -> Column:
        return ~base_failed() & (self.posterior() >= KEEP_FROM)


def fit_rules(measured: DataFrame, rounds: int = 50) -> RuleModel:
    """Estimate how the rules vote on good and bad documents by expectation-maximisation.

    It starts from the belief that a document is bad if any rule says so. Votes for and against are
    weighed apart, and an abstention says nothing: most junk breaks a single rule and would otherwise
    be saved by all others. Documents that fail the base rules are left out: no vote decides on them, and as a
    large group of one kind they would pass for what a bad document looks like. An empty table gives even odds and votes without weight.
    """
    votes = measured.where(~base_failed()).groupBy(*[_vote(name).alias(name) for name in RULES]).agg(F.count(F.lit(1)).alias("n"))
    patterns = [([row[name] for name in RULES], row["n"]) for row in votes.collect()]
    good = [0.05 if min(pattern) < 0 else 0.95 for pattern, _ in patterns]
    model = RuleModel(0.5, {name: dict.fromkeys((-1, 1), (0.5, 0.5)) for name in RULES})
    for _ in range(rounds if patterns else 0):
        total = sum(n for _, n in patterns)
        is_good = sum(p * n for p, (_, n) in zip(good, patterns, strict=True))
        chances: dict[str, dict[int, tuple[float, float]]] = {}
        for k, name in enumerate(RULES):
            cast = {-1: [1.0, 1.0], 0: [1.0, 1.0], 1: [1.0, 1.0]}
            for p, (pattern, n) in zip(good, patterns, strict=True):
                cast[pattern[k]][0] += p * n
                cast[pattern[k]][1] += (1 - p) * n
            shares = {v: (a / (is_good + 3), b / (total - is_good + 3)) for v, (a, b) in cast.items()}
            chances[name] = {-1: (min(shares[-1][0], FALSE_ALARMS), shares[-1][1]), 1: shares[1]}
        model = RuleModel((is_good + 1) / (total + 2), chances)
        for i, (pattern, _) in enumerate(patterns):
            odds = math.log(model.prior / (1 - model.prior))
            for name, vote in ((n, v) for n, v in zip(RULES, pattern, strict=True) if v):
                odds += math.log(chances[name][vote][0] / chances[name][vote][1])
            good[i] = 1 / (1 + math.exp(-max(-500.0, odds)))
    return model
