"""Column expressions that generate a fake value with the same type, script and format as the original.

All random choices derive from a ``seed`` column, so the output is deterministic. ``extra_length`` adds that
many characters, which enlarges the value space when a format has too few distinct values for all entities.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    concat,
    concat_ws,
    conv,
    element_at,
    greatest,
    least,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    split,
    substr,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from farelake.llm.entities import case_when

# Per script: vowels to sample, consonants to sample, and additional letters that are recognized as vowels.
_LETTERS = {
    "Cyrillic": ("аеиоу", "бвгдзклмнпрст", "ёыэюяіїє"),
    "Greek": ("αεηιο", "βγδκλμνπρτφχ", "υωάέήίόύώ"),
    "Latin": ("aeiou", "bdfghklmnprstvz", "àáâäèéêëìíîïòóôöùúûü"),
}

# Gendered surname suffixes in Russian, Polish, Czech, Icelandic and Greek.
_GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ov ova ev eva ski ska ová sson dóttir ος ου ης η ας α".split()
_ENDING = f"(?<=..)(?:{'|'.join(_GENDERED_ENDINGS)})$"

_HEX = "0123456789abcdef"


def characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def surname_stem(name: Column) -> Column:
    return regexp_replace(name, _ENDING, "")


def fake_surname(original: Column, seed: Column, extra_length: int) -> Column:
    """Generate a pronounceable surname in the same script, preserving any gendered suffix."""
    length = greatest(F.length(surname_stem(original)), lit(5)) + extra_length
    vowels = _script_letters(original, 0)
    consonants = _script_letters(original, 1)
    letters = transform(
        sequence(length, lit(1)),
        lambda pos: _random_char(
            when(pos % 2 == 0, vowels).otherwise(consonants), seed, pos
        ),
    )
    return concat(array_join(letters, ""), regexp_extract(original, _ENDING, 0))


def fake_email(
    original: Column, seed: Column, domain_seed: Column, extra_length: int
) -> Column:
    """Generate an email address with the same top-level domain. Addresses on one domain share a fake domain."""
    host = regexp_extract(original, r"@.*\.", 0)
    local_part = concat(
        _scramble(substring_index(original, "@", 1), seed),
        _random_digits(lit(extra_length), seed),
    )
    return concat(
        local_part, _scramble(host, domain_seed), substring_index(original, ".", -1)
    )


def fake_secret(original: Column, seed: Column, extra_length: int) -> Column:
    """Generate a secret. Hexadecimal input, such as a key or IPv6 address, stays hexadecimal and keeps its case."""

    def randomize_hex_char(char: Column, pos: Column) -> Column:
        return when(char == ":", char).otherwise(_random_char(lit(_HEX), seed, pos))

    lower_hex = array_join(transform(characters(original), randomize_hex_char), "")
    cased_hex = when(original == lower(original), lower_hex).otherwise(upper(lower_hex))
    scrambled = match_case(original, _scramble(lower(original), seed))
    replacement = when(
        original.rlike("^(?=.*[a-fA-F:])[0-9a-fA-F:]+$"), cased_hex
    ).otherwise(scrambled)
    return concat(replacement, _random_digits(lit(extra_length), seed))


def fake_number(original: Column, seed: Column, extra_length: int) -> Column:
    """Generate a number of the same length. The first digit is 2 to 8, valid for both phone numbers and SSNs."""
    return concat(
        _random_char(lit("2345678"), seed, lit(-1)),
        _random_digits(F.length(original) - 1 + extra_length, seed),
    )


def fake_card_number(original: Column, seed: Column, extra_length: int) -> Column:
    """Generate a card number, preserving the first digit (the card network) and the result of the Luhn check."""
    payload = concat(
        left(original, lit(1)),
        _random_digits(F.length(original) - 2 + extra_length, seed),
    )
    return concat(
        payload,
        pmod(_luhn_sum(original) - _luhn_sum(concat(payload, lit("0"))), lit(10)).cast(
            "string"
        ),
    )


def fake_iban(original: Column, seed: Column, extra_length: int) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(original, lit(2))
    account = concat(
        upper(_scramble(lower(substr(original, lit(5))), seed)),
        _random_digits(lit(extra_length), seed),
    )

    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        characters(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def fake_ipv4(original: Column, seed: Column, extra_length: int) -> Column:
    """Generate an IPv4 address. Each octet keeps its number of digits unless ``extra_length`` is nonzero."""

    def randomize_octet(octet: Column, pos: Column) -> Column:
        low = lit(1) if extra_length else element_at(lit([1, 10, 100]), F.length(octet))
        high = lit(255) if extra_length else least(low * 10, lit(255))
        return (low + _random_index(high - low, seed, pos)).cast("string")

    return array_join(transform(split(original, r"\."), randomize_octet), ".")


def match_case(template: Column, text: Column) -> Column:
    """Apply the capitalization of ``template`` to the lowercase ``text``, position by position."""
    chars = zip_with(
        characters(template),
        characters(text),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return array_join(chars, "")


def match_separators(template: Column, text: Column) -> Column:
    """Insert the separators of ``template`` into the alphanumeric ``text`` at the same positions."""
    parts = zip_with(
        split(template, r"\w"),
        characters(text),
        lambda sep, char: concat_ws("", sep, char),
    )
    return array_join(parts, "")


def _random_index(n_choices: Column, seed: Column, pos: Column) -> Column:
    return pmod(xxhash64(seed, pos), n_choices).cast("int")


def _random_char(alphabet: Column, seed: Column, pos: Column) -> Column:
    return substr(alphabet, _random_index(F.length(alphabet), seed, pos) + 1, lit(1))


def _random_digits(count: Column, seed: Column) -> Column:
    sampled = transform(
        array_repeat(lit(string.digits), count),
        lambda digits, pos: _random_char(digits, seed, pos),
    )
    return array_join(sampled, "")


def _script_letters(text: Column, letter_type: int) -> Column:
    """Return the vowels (0) or consonants (1) of the text's script, falling back to Latin for unlisted scripts."""
    scripts = [
        (text.rlike(rf"\p{{Is{script}}}"), letters[letter_type])
        for script, letters in _LETTERS.items()
    ]
    return case_when(scripts).otherwise(_LETTERS["Latin"][letter_type])


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant in lowercase text with a random one, keeping other characters."""
    vowels = lit(
        "".join(
            base_vowels + extra_vowels
            for base_vowels, _, extra_vowels in _LETTERS.values()
        )
    )

    def randomize_char(char: Column, pos: Column) -> Column:
        alphabets = [
            (char.rlike(r"\d"), string.digits),
            (vowels.contains(char), _script_letters(char, 0)),
            (char.rlike(r"\p{L}"), _script_letters(char, 1)),
        ]
        return _random_char(case_when(alphabets).otherwise(char), seed, pos)

    return array_join(transform(characters(text), randomize_char), "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        value = digit.cast("int") * (1 + pos % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(characters(reverse(digits)), weight_digit)
    return aggregate(values, lit(0), lambda acc, value: acc + value)
