"""Licence statements in documents, recognised sentence by sentence."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.licence_rules import RULES, common_notices, common_rules
from basketlens.sources.tables import read_table

__all__ = ["RULES", "common_notices", "common_rules", "find_licences", "licences_job"]

#: Stands where a sentence ends.
END = "\x01"
#: Sentences end at marks followed by white space and at lines without a word; `{other}` is
#: any character of no word but a line break, `{inner}` one that is no END either.
STEPS = [
    (r"(?<![.!?;:])[.!?;:]++(?=\s|$)|\n{other}*+(?=\n)", END),
    (r"{inner}+", " "),
    (rf"(?<![ \n])[ \n]*+{END}[ \n{END}]*+", END),
    (r" ?\n ?", "\n"),
]
#: Sentences of so few characters are the numbers of list items.
ITEM = 2
#: A notice is a sentence in which one of these phrases comes before the names of licences, or a
#: name under a heading; none of the words in DENIED may stand before the phrase.
GRANTED = (
    r"(?:(?:licen[sc]ed|released|distributed|redistributed|published|available|provided|offered|shared|usable|used?|copied)"
    r"(?: \w+){0,3}? under|(?:governed|covered) by|(?:spdx license identifier|licen[sc]e) is)"
)
DENIED = r"\b(?:not|never|no|nor|neither|cannot|without|isn t|aren t|wasn t)\b"
#: What may stand between such a phrase and a name, and between two names.
FILLERS = r"(?: (?:either|both|of|the|a|an|terms|and|or|conditions|with|licen[sc]es?))*"
#: What follows a name, so that the name of a licence is not part of another one.
FOLLOWS = r"(?= (?:licen[sc]es?|only|or|and|at|see|which|with|as|that|for|in|terms|unless|on|you|by|if|it)\b|$)"


def _sentences(text: str) -> list[str]:
    """Sentences of a rule in the form in which texts are compared."""
    for pattern, by in STEPS:
        text = re.sub(pattern.replace("{other}", r"(?:[^\w\n]|_)").replace("{inner}", rf"(?:[^\w\n{END}]|_)"), by, text)
    return [s for s in (part.strip() for part in text.lower().replace("\n", " ").split(END)) if len(s) > ITEM]


def _any_of(phrases: Iterable[tuple[str, ...]]) -> str:
    """A pattern for phrases that may run over several lines; common beginnings are tried once."""
    followers: dict[str, set[tuple[str, ...]]] = {}
    for first, *rest in phrases:
        followers.setdefault(first, set()).add(tuple(rest))
    options = []
    for word, rests in sorted(followers.items()):
        longer = rests - {()}
        tail = rf"[ \n]{_any_of(longer)}" if longer else ""
        options.append(word + (f"(?:{tail})?" if tail and () in rests else tail))
    return options[0] if len(options) == 1 else f"(?:{'|'.join(options)})"


def _names_pattern(phrases: Iterable[str]) -> str:
    """Names in their compared form, longer ones first."""
    return rf"(?:{'|'.join(sorted(phrases, key=lambda phrase: (-len(phrase), phrase)))}){FOLLOWS}"


def _split(text: Column, edges: list[str], phrases: Iterable[str]) -> Column:
    """Sentences of a text. Single line breaks join, except around a sentence in `edges`."""
    for pattern, by in STEPS:
        pattern = pattern.replace("{other}", r"[^\p{L}\p{N}\n]").replace("{inner}", r"[^\p{L}\p{N}\n" + END + "]")
        text = F.regexp_replace(text, F.lit(pattern), F.lit(by))
    text = F.lower(text)
    if edges:
        known = _any_of(tuple(edge.split()) for edge in edges)
        text = F.regexp_replace(text, F.lit(rf"(?<![^\n{END}])({known})(?![^\n{END}])"), F.lit(f"{END}$1{END}"))
    if phrases:
        # A heading and the line of the name after it make one sentence.
        named = rf"(?:the )?(?:{'|'.join(phrases)})(?: [^\n{END}]*+)?(?=[\n{END}]|$)"
        heading = rf"(^|[\n{END}]) ?(spdx license identifier|licen[sc]e)[\n{END}]++({named})"
        text = F.regexp_replace(text, F.lit(heading), F.lit(f"$1$2 is $3{END}"))
    parts = F.split(F.replace(text, F.lit("\n"), F.lit(" ")), END)
    return F.filter(F.transform(parts, lambda s: F.trim(s)), lambda s: s != "")


def find_licences(
    docs: DataFrame,
    text_column: str = "text",
    keep: list[str] | None = None,
    rules: Iterable[tuple[str, list[str]]] | None = None,
    notices: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Name the licence statements of every whole text.

    `rules` holds the name and the sentences of each statement, by default those
    of `common_rules`; several rules may share a name. Earlier rules come first:
    sentences that one rule has matched are not matched again. `notices` holds the
    names by which short notices call each licence, by default those of
    `common_notices`, or none beside rules of one's own. A sentence that grants use
    under such names is a notice of each, called "<name>-notice".

    Returns `row` (a struct of the columns in `keep`, by default all),
    `n_sentences`, `n_licence_sentences` and `licences`, the names found, each once:
    statements of several sentences, then notices, then single sentences, all in their given order. A rule matches where its sentences follow each
    other without another sentence between them; case, punctuation, spacing, line
    breaks, comment marks and the numbers of list items do not matter. A statement
    begins and ends with a sentence or a line. Null and blank texts have no
    sentences and no licence. Repeated rows get equal results, and an empty table
    gives an empty one.
    """
    columns = [F.col(f"`{name}`") for name in keep or docs.columns]
    listed = [(name, _sentences("\n\n".join(given))) for name, given in (common_rules() if rules is None else rules)]
    listed = [(name, sentences) for name, sentences in listed if sentences]
    # Wordings that each are a whole rule of one name share a number, and so become one rule.
    uses = Counter(s for _, sentences in listed for s in sentences)
    numbers: dict[str, int] = {}
    alone: dict[str, int] = {}
    for name, sentences in listed:
        for s in sentences:
            if s not in numbers:
                new = len(numbers) + 1
                numbers[s] = alone.setdefault(name, new) if len(sentences) == uses[s] == 1 else new
    edges = sorted({s for _, sentences in listed for s in (sentences[0], sentences[-1])})
    if notices is None:
        notices = common_notices() if rules is None else {}
    forms = {" ".join(re.findall(r"[a-z0-9]+", form.lower())): name for name, given in notices.items() for form in given}
    own = {name: len(numbers) + place for place, name in enumerate(notices, 1)}
    parts = docs.select(
        F.struct(*columns).alias("row"), _split(F.coalesce(F.col(text_column), F.lit("")), edges, forms).alias("sentences")
    )

    def table(keys: Iterable[str], values: Iterable[int]) -> Column:
        return F.map_from_arrays(F.array(*map(F.lit, keys)), F.array(*map(F.lit, values)))

    def number(s: Column) -> Column:
        found = F.when(F.length(s) <= ITEM, F.array(F.lit(-1)))
        if numbers:
            # The set is asked first: looking up a map compares its keys one by one.
            found = found.when(s.isin(list(numbers)), F.array(F.element_at(table(numbers, numbers.values()), s)))
        if forms:
            names = _names_pattern(forms)
            granted = rf"^(.*?)\b{GRANTED}((?:{FILLERS} {names})+)"
            called = F.regexp_extract_all(F.regexp_extract(s, granted, 2), F.lit(f"({names})"), F.lit(1))
            is_notice = F.rlike(s, F.lit(r" under |ed by |^(?:spdx license identifier|licen[sc]e) is ")) & F.rlike(s, F.lit(granted))
            denied = F.rlike(F.regexp_extract(s, granted, 1), F.lit(DENIED))
            lookup = table(forms, [own[name] for name in forms.values()])
            found = found.when(is_notice & ~denied, F.transform(called, lambda name: F.element_at(lookup, name)))
        return found.otherwise(F.array(F.lit(0)))

    numbered = parts.select("row", F.transform("sentences", number).alias("by_sentence")).withColumn(
        "numbers", F.flatten("by_sentence")
    )
    # Longer statements, then notices, then single sentences.
    given = [(name, "".join(f" {numbers[s]} " for s in sentences), len(sentences) > 1) for name, sentences in listed]
    sequences = dict.fromkeys(
        [(name, sequence) for name, sequence, several in given if several]
        + [(f"{name}-notice", f" {place} ") for name, place in own.items()]
        + [(name, sequence) for name, sequence, several in given if not several]
    )
    table = F.arrays_zip(
        F.split(F.lit("\n".join(name for name, _ in sequences)), "\n").alias("name"),
        F.split(F.lit("\n".join(numbers for _, numbers in sequences)), "\n").alias("numbers"),
    )
    told = F.filter("numbers", lambda n: n >= 0)
    sequence = F.concat(F.lit(" "), F.array_join(told.cast("array<string>"), "  "), F.lit(" "))
    # Most rules have no sentence in a text; they are left out before sentences are taken away.
    found = F.aggregate(
        F.filter(table, lambda rule: F.contains(F.col("sequence"), rule["numbers"])),
        F.struct(F.col("sequence").alias("left"), F.array().cast("array<string>").alias("names")),
        lambda so_far, rule: F.struct(
            F.replace(so_far.left, rule["numbers"], F.lit(" - ")).alias("left"),
            F.when(F.contains(so_far.left, rule["numbers"]), F.array_append(so_far.names, rule["name"]))
            .otherwise(so_far.names)
            .alias("names"),
        ),
        lambda total: F.array_distinct(total.names),
    )
    recognised = F.size(F.filter("by_sentence", lambda found: found[0] > 0))
    return numbered.withColumn("sequence", sequence).select(
        "row",
        F.size("by_sentence").alias("n_sentences"),
        recognised.alias("n_licence_sentences"),
        F.when(recognised > 0, found).otherwise(F.array().cast("array<string>")).alias("licences"),
    )


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licence statements of every stored document."""
    found = find_licences(read_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_sentences", "n_licence_sentences", "licences")
