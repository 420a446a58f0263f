"""Synthetic examples for training the PII tagger on unlabelled corpora.

Corpus texts provide realistic background text, weakly labelled by the regexes. Phrases containing
synthetic names and numbers are injected into them, along with similar non-PII hard negatives. Both
positives and negatives recur without a cue, occasionally dozens of times, so the repeats can only
be classified by linking them to the original mention.
"""

import random
import string
from collections.abc import Iterator, Sequence

from limbwise.llm.pii_patterns import Span, is_card, pattern_spans

Example = tuple[str, list[Span]]

# Phrases that introduce a person's name, in English, German, French and Spanish.
_NAME_TEMPLATES = (
    "Mr. {}",
    "Mrs. {}",
    "Ms. {}",
    "Dr. {}",
    "Prof. {}",
    "Mr {}",
    "Dear {},",
    "my name is {}",
    "Name: {}",
    "Regards,\n{}",
    "Sincerely,\n{}",
    "signed by {}",
    "written by {}",
    "contact {}",
    "Herr {}",
    "Frau {}",
    "mein Name ist {}",
    "ich heiße {}",
    "Monsieur {}",
    "Madame {}",
    "Mme {}",
    "je m'appelle {}",
    "señor {}",
    "señora {}",
    "me llamo {}",
    "mi nombre es {}",
)
# Common given names in these languages, which are a sufficient cue for a following surname.
GIVEN_NAMES = (
    "Barbara",
    "Carlos",
    "Carmen",
    "Daniel",
    "David",
    "Elizabeth",
    "François",
    "James",
    "Jean",
    "Jennifer",
    "John",
    "José",
    "Juan",
    "Klaus",
    "Laura",
    "Luis",
    "Maria",
    "Marie",
    "Mary",
    "Michael",
    "Paul",
    "Peter",
    "Pierre",
    "Robert",
    "Sabine",
    "Sarah",
    "Thomas",
    "William",
)
# Common nouns that can appear in place of a name.
ROLES = (
    "Client",
    "Colleague",
    "Customer",
    "Editor",
    "Friend",
    "Guest",
    "Madam",
    "Member",
    "Reader",
    "Sales",
    "Sir",
    "Staff",
    "Support",
    "Team",
    "User",
)
# Phrases that introduce a proper noun that is not a person.
_PLACE_TEMPLATES = (
    "in {}",
    "the {} project",
    "under the {}",
    "city of {}",
    "made with {}",
    "welcome to {}",
    "it is {}",
    "nach {}",
    "die {}",
    "ville de {}",
    "le {}",
    "ciudad de {}",
    "el {}",
    "{}",
    ". {}",
)
# Phrases that introduce a phone number, and ones that introduce a non-PII number.
_PHONE_TEMPLATES = (
    "call {}",
    "call me at {}",
    "phone: {}",
    "Tel. {}",
    "mobile {}",
    "fax: {}",
    "Telefon {}",
    "téléphone {}",
    "teléfono {}",
)
_NUMBER_TEMPLATES = (
    "order {}",
    "part no. {}",
    "ISBN {}",
    "version {}",
    "item {}",
    "ref: {}",
    "{}",
)
# Phone number formats without a country code; each # is a digit.
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###-####",
    "0### ######",
    "###.###.####",
)


def planted_examples(
    backgrounds: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` annotated texts, cycling through ``backgrounds``, which may be empty."""
    rng = random.Random(seed)
    return [
        _inject_mentions(
            backgrounds[index % len(backgrounds)] if backgrounds else "", rng
        )
        for index in range(count)
    ]


def _inject_mentions(background: str, rng: random.Random) -> Example:
    filler = [_random_word(rng) for _ in range(rng.randint(4, 24))]
    parts = [("{}", word, None) for word in (*background.split(" "), *filler)]
    for mention in _generate_mentions(rng):
        parts.insert(rng.randint(0, len(parts)), mention)
    rendered, spans, offset = [], [], 0
    for template, value, kind in parts:
        if kind:
            start = offset + template.index("{}")
            spans.append(Span(kind, start, start + len(value)))
        rendered.append(template.format(value))
        offset += len(rendered[-1]) + 1
    text = " ".join(rendered)
    return text, spans + pattern_spans(text)


def _generate_mentions(rng: random.Random) -> Iterator[tuple[str, str, str | None]]:
    """Yield ``(template, value, kind)`` tuples, where ``kind`` is the PII label or ``None``."""

    def random_punctuation() -> str:
        return rng.choice(("", "", "", ".", ","))

    for templates, kind in ((_NAME_TEMPLATES, "name"), (_PLACE_TEMPLATES, None)) * 2:
        words = [_random_word(rng).title() for _ in range(rng.choice((1, 2, 2)))]
        yield rng.choice(templates) + random_punctuation(), " ".join(words), kind
        is_frequent = rng.random() < 0.03
        for _ in range(
            rng.randint(7, 60) if is_frequent else rng.choice((0, 1, 1, 2, 3))
        ):
            repeat = rng.choice(words) + rng.choice(("", "", "", "s"))
            yield rng.choice(
                ("{}", f"{_random_word(rng)}. {{}}")
            ) + random_punctuation(), repeat, kind
    if rng.random() < 0.1:
        yield rng.choice(_NAME_TEMPLATES) + random_punctuation(), rng.choice(
            ROLES
        ), None
    if rng.random() < 0.2:
        prefix = rng.choice(("", "", f"{_random_word(rng).title()} "))
        full_name = f"{rng.choice(GIVEN_NAMES)} {_random_word(rng).title()}"
        yield prefix + "{}" + random_punctuation(), full_name, "name"
    for templates, kind in ((_PHONE_TEMPLATES, "phone"), (_NUMBER_TEMPLATES, None)):
        if rng.random() < 0.7:
            number = _random_number(rng.choice(_PHONE_FORMATS), rng)
            for template in [rng.choice(templates), "{}"][: rng.randint(1, 2)]:
                yield template + random_punctuation(), number, kind
    if rng.random() < 0.4:
        yield "{}" + random_punctuation(), f"{_random_pattern_candidate(rng)} {_random_word(rng).title()}", None
        yield "{}" + random_punctuation(), f"{_random_pattern_candidate(rng)} {_random_word(rng)} {_random_pattern_candidate(rng)}", None
    if rng.random() < 0.2:
        menu_items = rng.choices(
            [_random_word(rng).title() for _ in range(2)], k=rng.randint(3, 12)
        )
        yield "{}", rng.choice((" ", ", ", " | ")).join(menu_items), None


def _random_pattern_candidate(rng: random.Random) -> str:
    """Generate an address or number that is either a valid pattern match or a near miss."""
    card_prefix = _random_number(
        rng.choice(("4##############", "5### #### #### ###")), rng
    )
    return rng.choice(
        (
            f"{_random_word(rng)}.{_random_word(rng)}@{_random_word(rng)}.example",
            ".".join(str(rng.randrange(300)) for _ in range(4)),
            next(
                card_prefix + digit
                for digit in string.digits
                if is_card(card_prefix + digit)
            ),
            card_prefix + rng.choice(string.digits),
            _random_number("+# " + rng.choice(_PHONE_FORMATS), rng),
            _random_number(rng.choice(("+# ###", "20##-0#-1#", "#.##", "##:##")), rng),
        )
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))


def _random_number(template: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in template
    )
