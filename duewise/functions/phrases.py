"""Extract the rule from free-form schedule text and normalize it to a small language-neutral vocabulary."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewise.functions.text import MONTHS, WEEKDAYS

# Scheduling concepts mapped to their English, French, German, Spanish and Japanese forms.
GLOSSARY = {
    "every": "every each per chaque tous toutes jede jeden jedes alle cada todos 毎",
    "day": "day days jour jours tag tage día días 日",
    "week": "week weeks semaine semaines woche wochen semana semanas 週",
    "month": "month months mois monat monats monate mes meses 月",
    "3 month": "quarter trimestre quartal",
    "6 month": "semester semestre halbjahr",
    "12 month": "year année jahr año 年",
    "half": "half",
    "cycle": "cycle period",
    "business": "business working ouvré ouvrés ouvrable hábil hábiles",
    "business day": "weekday weekdays workday werktag werktage",
    "every day": "daily quotidien täglich diario",
    "every week": "weekly hebdomadaire wöchentlich semanal",
    "every 2 week": "fortnightly biweekly",
    "every month": "monthly mensuel monatlich mensual",
    "every 3 month": "quarterly trimestriel vierteljährlich trimestral",
    "every 12 month": "annually yearly annuel jährlich anual",
    "1": "one single",
    "2": "two other deux zwei dos",
    "3": "three trois drei tres",
    "time": "time times fois mal vez veces",
    "1 time": "once einmal einmalig",
    "2 time": "twice zweimal",
    "first": "first premier erste ersten primer",
    "second": "second deuxième zweite zweiten segundo",
    "third": "third troisième dritte dritten tercer",
    "fourth": "fourth quatrième vierte vierten cuarto",
    "last": "last final end close dernier letzte letzten último",
    "event": "when whenever after before within upon demand request needed",
    "monday": "monday mondays mon lundi montag lunes",
    "tuesday": "tuesday tuesdays tue tues mardi dienstag martes",
    "wednesday": "wednesday wednesdays wed weds mercredi mittwoch miércoles",
    "thursday": "thursday thursdays thu thur thurs jeudi donnerstag jueves",
    "friday": "friday fridays fri vendredi freitag viernes",
    "saturday": "saturday saturdays sat samedi samstag sábado",
    "sunday": "sunday sundays sun dimanche sonntag domingo",
    **{month: month for month in MONTHS},
}
FILLER_WORDS = "a an and at in of on only the le la les de du des am el del los に の"

# Generalized concepts that identify a phrase as a schedule rule.
TIME_CONCEPTS = ["day", "week", "month", "time", "<weekday>", "<month>"]

ORDINALS = {"first": 1, "second": 2, "third": 3, "fourth": 4, "last": -1}

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_DATE_AND_TIME_CLAUSES = r"(?:effective|until) \d+[- /.]\w+[- /.]\d+|for \d+ occurrences|from \d+:\d+ to \d+:\d+"
_ANY_DATE = r"\d+\W{1,3}\p{L}+\W{1,3}\d+|\d+[-/.]\d+[-/.]\d+|\p{L}{3,9} \d\d?,? \d{4}|further\W+notice|tb[acd]"
_NON_RULE_CLAUSES = (
    rf"(?<!\w)(?:(?:effective|until)(?!\w)(?:\W+(?:{_ANY_DATE}))?"
    r"|for\W+\w+\W+occurrences?|from\W+\d+:\d+(?:\W+to\W+\d+:\d+)?)"
)
_VERB = r"(?<!\w)(?:occurs|runs|repeats|due)(?!\w)"

# A token is a number, a run of letters, or a single character of a script written without spaces.
_WORD = r"(?:(?<= )-)?\d+|[぀-鿿]|[\p{L}&&[^぀-鿿]]+"
_NUMBER = r"-?\d+"


def strip_dates(lower_text: Column) -> Column:
    """Remove dates, occurrence counts and times of day, which make nearly every text unique."""
    return F.regexp_replace(lower_text, _DATE_AND_TIME_CLAUSES, "")


def words(text: Column) -> Column:
    """Tokenize text in any script into words and numbers."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def extract_rule_clause(text: Column) -> Column:
    """Extract the lowercased rule clause from anywhere in the text.

    Strip the start, end and time-of-day clauses, then select the sentence most likely to be a rule,
    taking the earliest on ties. Drop its subject unless only the words before the verb give the frequency.
    """
    frequency_words = _get_glossary_words(
        lambda concept: concept.startswith("every") or concept.endswith("time")
    )
    # In "am 3. jeden Monats" the full stop marks an ordinal, not a sentence boundary.
    sentence_boundary = rf"\.\s+(?<!\d\.\s)|\.\s+(?!(?:{'|'.join(frequency_words)})\b)"

    def has_glossary_word(fragment: Column) -> Column:
        return F.arrays_overlap(
            words(fragment), _word_array_literal(_get_glossary_words(bool))
        )

    def has_frequency_word(fragment: Column) -> Column:
        return F.arrays_overlap(words(fragment), _word_array_literal(frequency_words))

    def rank_sentence(sentence: Column, index: Column) -> Column:
        subject, predicate = (
            F.element_at(F.split(sentence, _VERB, 2), position) for position in (1, -1)
        )
        has_verb = sentence.rlike(_VERB)
        rank = (
            F.when(
                sentence.contains("occurs")
                | has_frequency_word(sentence)
                | has_verb & has_glossary_word(predicate),
                0,
            )
            .when(has_verb | has_glossary_word(sentence), 1)
            .when(F.size(words(sentence)) > 0, 2)
            .otherwise(3)
        )
        keep_subject = has_frequency_word(subject) & ~has_glossary_word(predicate)
        return F.struct(
            rank,
            index,
            F.when(keep_subject, sentence).otherwise(predicate).alias("clause"),
        )

    sentences = F.split(
        F.regexp_replace(F.lower(text), _NON_RULE_CLAUSES, ""), sentence_boundary
    )
    return F.trim(F.array_min(F.transform(sentences, rank_sentence))["clause"])


def tidy(clause: Column) -> Column:
    """Normalize a clause to tokens separated by single spaces, converting full-width digits to ASCII."""
    return F.array_join(
        words(F.translate(clause, _FULL_WIDTH_DIGITS, "0123456789")), " "
    )


def mask_numbers(phrase: Column) -> Column:
    """Replace each number in the phrase with "#"."""
    return F.regexp_replace(phrase, _NUMBER, "#")


def unmask_numbers(masked: Column, source: Column) -> Column:
    """Replace the "#" placeholders in `masked` with the numbers from `source`, in order."""
    numbers = F.regexp_extract_all(source, F.lit(_NUMBER), 0)
    parts = F.zip_with(
        F.split(masked, "#"),
        numbers,
        lambda part, number: F.concat_ws("", part, number),
    )
    return F.array_join(parts, "")


def concepts(phrase: Column) -> Column:
    """Map a normalized phrase to glossary concepts, dropping stop words and preserving unknown words."""
    glossary_map = _build_glossary_map()
    translated = F.transform(
        F.split(phrase, " "), lambda word: F.coalesce(glossary_map[word], word)
    )
    joined = F.array_join(F.array_remove(translated, ""), " ")
    return F.replace(joined, F.lit("half 12 month"), F.lit("6 month"))


def has_unknown_word(masked: Column) -> Column:
    """Check whether a normalized, number-masked phrase has a word outside `GLOSSARY` and `FILLER_WORDS`."""
    return (
        F.size(
            F.array_except(
                F.split(masked, " "),
                F.array_append(F.map_keys(_build_glossary_map()), "#"),
            )
        )
        > 0
    )


def generalize_concepts(concept_text: Column) -> Column:
    """Return a concept array with placeholders for numbers, weekdays, months and "second" to "fourth"."""
    placeholders = {
        "<weekday>": WEEKDAYS,
        "<month>": MONTHS,
        "<nth>": ("second", "third", "fourth"),
    }
    masked = mask_numbers(concept_text)
    for placeholder, names in placeholders.items():
        masked = F.regexp_replace(masked, rf"\b(?:{'|'.join(names)})\b", placeholder)
    return F.array_remove(F.split(masked, " "), "")


def has_time_concept(terms: Column) -> Column:
    """Check whether the output of `generalize_concepts` contains any of `TIME_CONCEPTS`."""
    return F.arrays_overlap(terms, F.lit(TIME_CONCEPTS))


def _get_glossary_words(concept_filter: Callable[[str], bool]) -> list[str]:
    """Return the glossary words whose concept satisfies `concept_filter`."""
    return [
        word
        for concept, forms in GLOSSARY.items()
        if concept_filter(concept)
        for word in forms.split()
    ]


def _word_array_literal(forms: list[str]) -> Column:
    return F.split(F.lit(" ".join(forms)), " ")


def _build_glossary_map() -> Column:
    entries = {**GLOSSARY, "": FILLER_WORDS}
    pairs = (
        f"{word}:{concept}"
        for concept, forms in entries.items()
        for word in forms.split()
    )
    return F.str_to_map(F.lit(",".join(pairs)))
