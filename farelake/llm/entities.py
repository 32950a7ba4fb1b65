"""PII detection: patterns for each entity type, and normalization rules for matching mentions of the same entity."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_union,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Common given names, grouped by script and gender. A name is only ever replaced by another from the same group.
GIVEN_NAMES = (
    "Alice Amelia Anna Barbara Camille Carmen Catherine Charlotte Claire Elizabeth Emily Emma Fatima Greta Hannah "
    "Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Olivia Sarah Sophie Susan",
    "Ahmed Andrew Antonio Carlos Charles Christopher Daniel David Edward François George Hans Henry Jacques James "
    "John José Joseph Juan Klaus Luis Matthew Michael Paul Peter Pierre Richard Robert Stefan Thomas William",
    "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей",
    "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    "Αλέξανδρος Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
)

# Honorifics. Capitalized words that follow one are treated as a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra".split()

# Caseless scripts are excluded because they put no space between a word and an adjacent address or number.
_ALNUM = r"\p{Lu}\p{Ll}0-9"
_START = rf"(?<![{_ALNUM}])"
_END = rf"(?![{_ALNUM}])"
_NAME_WORD = rf"\p{{Lu}}\p{{Ll}}{{1,30}}+(?:\p{{Lu}}\p{{Ll}}{{1,30}}+)?{_END}"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9a-fA-F]{1,4}"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}[:=] {0,3}["']?"""
_SECRET_PREFIX = "AKIA|gh[opsu]_|sk-|sk_live_|xox[abp]-|Bearer "

# A quoted value after a label, an unquoted one with a digit, a key with a well-known prefix, and a long hex string.
_SECRETS = (
    rf"""{_SECRET_LABEL}(?<=["'])(?=[^"']{{0,5}}\w)[!#-&(-~]{{6,}}+""",
    rf"{_SECRET_LABEL}(?=[\w+/=-]{{0,63}}\d)[\w+/=-]{{8,}}+",
    rf"(?:{_SECRET_PREFIX})(?=[\w-]{{0,63}}[\dA-Z])[\w-]{{16,}}+",
    rf"(?=[a-fA-F]{{0,31}}\d)(?=\d{{0,31}}[a-fA-F])[0-9a-fA-F]{{32,128}}+{_END}",
)

# North American numbers with and without a country code, then other international numbers.
_PHONES = (
    r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}",
    r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
    r"\+(?=(?:[ ().-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}(?<=\d\d)",
)


@dataclass(frozen=True)
class IdentifierType:
    """An identifier's regex ``pattern``, and a ``lead`` regex for the non-identifying prefix that is preserved.

    Two mentions are the same entity if they match after the prefix, apart from the differences named by ``ignores``.
    """

    pattern: str
    ignores: str | None = None
    lead: str = ""


# If two patterns match at the same position, the first takes precedence.
IDENTIFIERS = {
    "email": IdentifierType(
        rf"[{_ALNUM}][{_ALNUM}._%+-]{{0,127}}+@(?:[{_ALNUM}-]{{1,63}}+\.){{1,8}}[\p{{Lu}}\p{{Ll}}]{{2,24}}",
        "case",
    ),
    "secret": IdentifierType(
        "|".join(_SECRETS),
        lead=f"{_SECRET_LABEL}(?:{_SECRET_PREFIX})?|{_SECRET_PREFIX}",
    ),
    "iban": IdentifierType(
        rf"[A-Z]{{2}}\d\d(?=[A-Z ]{{0,6}}\d)(?: ?[A-Z\d]{{4}}){{3,7}}(?: ?\d{{1,3}})?{_END}",
        "separators",
    ),
    "ipv6": IdentifierType(
        rf"(?:(?:{_HEXTET}:){{7}}|(?=[a-fA-F:]{{0,9}}\d)(?:{_HEXTET}:){{1,6}}:(?:{_HEXTET}:){{0,5}}){_HEXTET}{_END}",
        "case",
    ),
    "ipv4": IdentifierType(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"),
    "card": IdentifierType(
        r"(?<!\d[.,])(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)",
        "separators",
    ),
    "ssn": IdentifierType(r"\d{3}-\d\d-\d{4}(?!-?\d)", "separators"),
    # The country code and leading zeros form the prefix, so national and international formats are the same entity.
    "phone": IdentifierType(
        rf"(?:{'|'.join(_PHONES)})(?!\d)",
        "separators",
        r"(?:\+(?:\d{1,3}(?=\D)|[17]|\d\d))?[\D0]*(?=(?:\d\D*){4})",
    ),
}

_ANY_IDENTIFIER = "|".join(id_type.pattern for id_type in IDENTIFIERS.values())

# Candidates for replacement: an identifier, or a capitalized word that the document may have used in a name.
CANDIDATE_PATTERN = f"{_START}(?:{_ANY_IDENTIFIER}|{_NAME_WORD})"


def extract_mentions(text: Column, given_names: Sequence[str]) -> Column:
    """Extract the distinct identifiers and name words from a text, keeping their original spelling.

    A name is a capitalized word after a title or a known given name.
    """
    given_name = f"(?:{'|'.join(map(re.escape, given_names)) or '(?!)'}) "
    surname = rf"(?:\p{{Lu}}\. ){{0,2}}(?:\p{{Lu}}['’])?{_NAME_WORD}(?:-{_NAME_WORD})?"
    name_start = (
        rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLE}){{1,3}}+|(?={given_name}{surname}))"
    )
    full_name = f"(?:(?:{given_name}){{1,3}}|{_NAME_WORD} )?{surname}"
    names = array_join(
        regexp_extract_all(text, lit(f"{name_start}({full_name})"), 1), " "
    )
    identifiers = regexp_extract_all(text, lit(f"{_START}(?:{_ANY_IDENTIFIER})"), 0)
    return array_union(identifiers, regexp_extract_all(names, lit(_NAME_WORD), 0))


def classify_mention(mention: Column, given_names: Sequence[str]) -> Column:
    """Return the kind of a mention: a key of ``IDENTIFIERS``, or else ``given_name`` or ``surname``."""
    cases = [
        (mention.rlike(rf"\A(?:{id_type.pattern})\z"), name)
        for name, id_type in IDENTIFIERS.items()
    ]
    return case_when(
        [*cases, (mention.isin(list(given_names)), "given_name")]
    ).otherwise("surname")


def extract_prefix(mention: Column, kind: Column) -> Column:
    prefixes = {
        name: f"^(?:{id_type.lead})(?=.)"
        for name, id_type in IDENTIFIERS.items()
        if id_type.lead
    }
    return case_by_kind(
        kind,
        {name: regexp_extract(mention, prefix, 0) for name, prefix in prefixes.items()},
    ).otherwise("")


def ignores(kind: Column, variation: str) -> Column:
    """Return whether entity matching for this kind ignores ``variation``, either ``case`` or ``separators``."""
    names = [
        name for name, id_type in IDENTIFIERS.items() if id_type.ignores == variation
    ]
    return kind.isin(names + ["given_name", "surname"] * (variation == "case"))


def normalize_entity(value: Column, kind: Column) -> Column:
    """Return the canonical form of an entity. ``value`` is a mention with its prefix removed."""
    stripped = regexp_replace(value, r"\W", "")
    return (
        when(ignores(kind, "case"), lower(value))
        .when(ignores(kind, "separators"), stripped)
        .otherwise(value)
    )


def case_by_kind(kind: Column, values: Mapping[str, Column]) -> Column:
    return case_when([(kind == name, value) for name, value in values.items()])


def case_when(cases: Sequence[tuple[Column, Column | str]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))
