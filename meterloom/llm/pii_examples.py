"""Generate training examples for unlabeled corpora by inserting synthetic PII into passages.

All names, numbers and keys are randomly generated, not taken from real people. Hard negatives,
which only resemble PII, are inserted as well so that the model learns the decision boundary.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from meterloom.llm.pii_features import (
    FULL_TITLES,
    GIVEN_NAMES,
    MONTHS,
    SHORT_TITLES,
    STREET_SUFFIXES,
    STREET_WORDS,
)
from meterloom.llm.pii_patterns import Span

AnnotatedExample = tuple[str, list[Span]]

_FULL_NAME_TEMPLATES = ["{Word} {Word}", "{given} {Word}"]
_OTHER_NAME_TEMPLATES = [
    *(
        "{given}",
        "{Word}",
        "{WORD}",
        "{GIVEN} {WORD}",
        "{WORD} {WORD}",
        "{Word} {WORD}",
    ),
    *("{Word} O'{Word}", "{given} O'{Word}", "{Word} Mc{Word}", "{Word} {Word}-{Word}"),
]
# Each entry is (entity type, context phrases, entity formats). "*" marks where the entity goes.
_TEMPLATES = [
    (
        "email",
        ["*", "*", "mail *", "contact: *", "<*>"],
        [
            *("{word}@{word}.{zone}", "{word}.{word}@{word}.{zone}"),
            *(
                "{word}.{d2}@{word}{d1}.{word}.{zone}",
                "{word} [at] {word} [dot] {zone}",
            ),
            *("{word}(at){word}.{zone}", "{word} (at) {word} (dot) {zone}"),
            *("{word} [AT] {word} [DOT] {zone}", "{word} (AT) {word} (DOT) {zone}"),
        ],
    ),
    (
        "ip",
        ["*", "*", "from *", "host *"],
        [
            ".".join(["{octet}"] * 4),
            "2001:" + ":".join(["{x4}"] * 7),
            "fe80::{x4}:{x4}:{x4}:{x4}",
        ],
    ),
    (
        "phone",
        ["*", "*", "call *", "tel. *", "phone: *"],
        [
            *(
                "+1 ({d3}) {d3}-{d4}",
                "+{d2} {d2} {d4} {d4}",
                "({d3}) {d3}-{d4}",
                "{d3}-{d3}-{d4}",
            ),
            *(
                "{d3}.{d3}.{d4}",
                "0{d1} {d2} {d2} {d2} {d2}",
                "0{d2} {d4} {d4}",
                "{d3} {d3} {d4}",
            ),
        ],
    ),
    (
        "phone",
        [
            "call *",
            "tel. *",
            "phone: *",
            "mobile *",
            "Telefon *",
            "téléphone *",
            "teléfono *",
        ],
        ["{d3}-{d4}", "{d10}", "0{d3} {d7}", "{d3} {d3} {d3}"],
    ),
    (
        "account",
        ["*", "*", "card *", "account *", "IBAN *"],
        [
            *("{d16}", "{d16}", "{d4} {d4} {d4} {d4}", "{d4}-{d4}-{d4}-{d4}"),
            "{U2}{d2} {d4} {d4} {d4} {d4} {d2}",
        ],
    ),
    (
        "account",
        ["account *", "IBAN *", "account number: *"],
        ["{U2}{d20}", "{d10}", "{d12}"],
    ),
    ("national_id", ["*", "SSN *", "social security number *"], ["{d3}-{d2}-{d4}"]),
    (
        "national_id",
        ["passport *", "passport number *", "Reisepass *", "passeport *", "DNI *"],
        ["{U1}{d7}", "{U2}{d7}", "{d8}{U1}"],
    ),
    (
        "secret",
        [
            'token = "*"',
            "token: *",
            'api_key = "*"',
            "key=*",
            "secret: '*'",
            "Bearer *",
        ],
        ["{x32}", "{x40}", "{x64}", "{b24}7", "{word}_{b30}3", "{L24}"],
    ),
    ("secret", ["*", "*", "access key *"], ["AKIA{K16}", "ASIA{K16}", "AIza{b35}"]),
    (
        "secret",
        ["password: *", 'password = "*"', "password is *", "password=*"],
        ["{word}{d4}", "{b9}4", "{b20}5", "{b10}", "{L10}", "{L16}", "{Word}{Word}"],
    ),
    (
        "secret",
        ["password: *", 'password = "*"', "password=*"],
        ["{word}", "{Word}", "{U10}"],
    ),
    ("name", ["*", "*", "by *", "Dear *,"], ["{given} {Word}", "{given} {U1}. {Word}"]),
    ("name", ["{short_title}. *"], ["{Word}", "{given} {Word}"]),
    ("name", ["{full_title} *"], ["{Word}", "{given} {Word}"]),
    (
        "name",
        ["my name is *", "Name: *", "Patient: *", "Signed, *", "Regards, *"],
        _FULL_NAME_TEMPLATES,
    ),
    ("name", ["ich heiße *", "je m'appelle *", "me llamo *"], _FULL_NAME_TEMPLATES),
    ("name", ["my name is *", "Name: *", "Patient: *"], _OTHER_NAME_TEMPLATES),
    (
        "name",
        ["ich heiße *", "je m'appelle *", "me llamo *", "Regards, *"],
        _OTHER_NAME_TEMPLATES,
    ),
    (
        "name",
        ["{short_title}. *", "{full_title} *"],
        ["{WORD}", "O'{Word}", "Mc{Word}"],
    ),
    (
        "address",
        ["*", "*", "lives at *", "address: *", "Adresse: *", "habite *", "vive en *"],
        [
            *(
                "{n} {Word} {street}",
                "{n}{U1} {Word} {street}",
                "{n} {Word} {Word} {street}",
            ),
            *("{Word}{street_ending} {n}", "{n} rue {Word}", "{n} rue de la {Word}"),
            *("{n} rue du {Word}", "Calle {Word} {n}"),
        ],
    ),
    ("birth_date", ["born *", "born on *", "date of birth: *", "DOB *"], ["{date}"]),
    ("birth_date", ["geboren am *", "né le *", "née le *", "nacido el *"], ["{date}"]),
    (None, ["*", "on *", "since *", "updated: *"], ["{date}"]),
    (None, ["am *", "le *", "el *"], ["{date}"]),
    (
        None,
        ["*", "*", "about *", "of *"],
        ["{d3} {d3} {d3}", "{d2} {d3} {d3}", "{d3} {d3}"],
    ),
    (
        None,
        ["*", "*", "model *", "part number *"],
        ["{U1}{d7}", "{d8}{U1}", "{d1}{word}"],
    ),
    (
        None,
        ["commit *", "sha256: *", 'checksum = "*"', "md5 *"],
        ["{x32}", "{x40}", "{x64}"],
    ),
    (
        None,
        ["*", "order *", "ISBN *", "no. *"],
        ["{d5}", "{d8}", "978-{d1}-{d4}-{d4}-{d1}"],
    ),
    (
        None,
        ["*", "*", "version *", "at *", "in *", "{Word} *", "{U2} *"],
        [
            *(
                "{n}",
                "19{d2}",
                "{d1}.{d1}",
                "{d1}.{n}.{d1}",
                "${n}.{d2}",
                "{n},{d3}",
                "{n}%",
            ),
            *(
                "{d2}:{d2}",
                "{n} {n} {n}",
                "19{d2}-20{d2}",
                "{word}{d1}",
                "9{d2}.{n}.3{d2}.{n}",
            ),
        ],
    ),
    (
        None,
        [
            "*",
            "{word} = *",
            "{word}=*",
            '{word} = "*"',
            "{word}('*')",
            "{word}: *",
            '"*"',
            "<*>",
        ],
        [
            *(
                "{word}{d1}",
                "{word}_{d2}",
                "0x{x4}",
                "{d1}e{d2}",
                "{U2}{d4}",
                "{word}[{n}:{n}]",
            ),
            *("{word}.{word}({n})", "{word}({d1}).{word}", "{word}/{word}-{d4}.{word}"),
            *("https://{word}{d1}.{zone}/{word}", "{word}/{d1}.{d1}/{word}", "@{word}"),
        ],
    ),
    (
        None,
        ["*", "*", "the *", "{Word}. *", "so it is. *", "this is *"],
        [
            "{Word} {Word}",
            "{Word} {Word} {Word}",
            "{Word} {Word} {Word} {Word} {Word} {Word}",
        ],
    ),
    (
        None,
        [
            "*",
            "{Word}: *",
            '{word} = "*"',
            "{word}={word}(*)",
            "{word}=*",
            "my {word} is *",
        ],
        [
            "{word}",
            "{Word}",
            "{WORD}",
            "{WORD} {WORD}",
            "{word}{Word}",
            "{Word}{Word}",
            "{Word}'s",
        ],
    ),
    (
        None,
        ["password *", "the password is *", "the name is *", "patient *", "name *"],
        ["{word}"],
    ),
]
_DATE_TEMPLATES = [
    *("{d2}/{d2}/{year}", "{year}-{d2}-{d2}", "{d2}.{d2}.{year}"),
    *("{day} {month} {year}", "{month} {day}, {year}"),
]
_ALPHABETS = {
    "d": string.digits,
    "x": "0123456789abcdef",
    "b": string.ascii_letters + string.digits,
    "L": string.ascii_letters,
    "U": string.ascii_uppercase,
    "K": string.ascii_uppercase + "234567",
}
_FALLBACK_WORDS = (
    "we met at home and talked about the plans for spring before it got late".split()
)
_ENDINGS = ["", "", "", "", "", ".", ",", "!", ")", ";", "**"]
_CONTEXT_WORDS = 7


def generate_synthetic_examples(
    passages: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[AnnotatedExample]:
    """Yield annotated lines of passage text with a few entities or hard negatives inserted.

    The passages should be free of PII. If there are none, built-in English text is used.
    """
    rng = Random(seed)
    tokenized_passages = [
        words for passage in passages if (words := passage.split())
    ] or [_FALLBACK_WORDS]
    weights = [len(formats) + 2 for _, _, formats in _TEMPLATES]
    for _ in range(num_examples):
        words = rng.choice(tokenized_passages)
        insert_at = rng.randrange(len(words) + 1)
        num_before, num_after = (rng.randrange(_CONTEXT_WORDS) for _ in range(2))
        text = " ".join(words[max(0, insert_at - num_before) : insert_at])
        spans = []
        templates = rng.choices(_TEMPLATES, weights, k=rng.choice([1, 1, 2, 3]))
        for i, (entity_type, contexts, formats) in enumerate(templates):
            filler_words = rng.choices(
                words + _FALLBACK_WORDS, k=rng.randrange(4) if i else 0
            )
            text = " ".join([text, *filler_words])
            prefix, suffix = _fill_template(rng.choice(contexts), words, rng).split("*")
            text += " " + (
                prefix.upper()
                if entity_type != "name" and rng.random() < 0.1
                else prefix
            )
            entity = _fill_template(rng.choice(formats), words, rng)
            if entity_type:
                spans.append(Span(entity_type, len(text), len(text) + len(entity)))
            text += entity + suffix + rng.choice(_ENDINGS)
        yield " ".join([text, *words[insert_at : insert_at + num_after]]), spans


def _fill_template(template: str, words: Sequence[str], rng: Random) -> str:
    """Randomly fill named placeholders (``{month}``) and alphabet-plus-length ones (``{d4}``)."""
    alpha_words = [
        word for word in words if word.isalpha() and len(word) > 2
    ] or _FALLBACK_WORDS
    generators = {
        "word": lambda: rng.choice(alpha_words).lower(),
        "Word": lambda: rng.choice(alpha_words).capitalize(),
        "WORD": lambda: rng.choice(alpha_words).upper(),
        "given": lambda: rng.choice(GIVEN_NAMES),
        "GIVEN": lambda: rng.choice(GIVEN_NAMES).upper(),
        "short_title": lambda: rng.choice(SHORT_TITLES),
        "full_title": lambda: rng.choice(FULL_TITLES),
        "street": lambda: rng.choice(STREET_WORDS),
        "street_ending": lambda: rng.choice(STREET_SUFFIXES),
        "month": lambda: rng.choice(MONTHS),
        "zone": lambda: rng.choice(["com", "org", "net", "de", "fr"]),
        "date": lambda: _fill_template(rng.choice(_DATE_TEMPLATES), words, rng),
        "day": lambda: str(rng.randint(1, 28)),
        "year": lambda: str(rng.randint(1920, 2029)),
        "octet": lambda: str(rng.randrange(256)),
        "n": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
    }

    def fill_placeholder(match: re.Match) -> str:
        if match[1] in generators:
            return generators[match[1]]()
        return "".join(rng.choices(_ALPHABETS[match[1][0]], k=int(match[1][1:])))

    return re.sub(r"\{(\w+)\}", fill_placeholder, template)
