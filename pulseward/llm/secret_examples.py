"""Data augmentation for the secret classifier, covering formats missing from a corpus's labelled findings.

All values are randomly generated. None is a real credential.
"""

import random
import re
import string
import uuid
from collections.abc import Sequence
from typing import NamedTuple

# Configuration keys for secret and non-secret values.
SECRET_NAMES = (
    "pwd",
    "pass",
    "passphrase",
    "password",
    "db_pass",
    "auth",
    "credential",
    "private_key",
    "access_key",
    "secret_key",
    "client_secret",
    "signing_key",
    "x-api-key",
    "token",
)
PLAIN_NAMES = (
    "id",
    "name",
    "version",
    "path",
    "url",
    "date",
    "user",
    "host",
    "order",
    "request_id",
    "file",
    "title",
    "note",
    "status",
    "model",
    "type",
)
# Issuer-specific key prefixes.
KEY_PREFIXES = (
    "",
    "",
    "",
    "",
    "sk-",
    "sk_live_",
    "ghp_",
    "glpat-",
    "xoxb-",
    "AIza",
    "eyJ",
)
PLACEHOLDERS = (
    "${{{}}}",
    "<{}>",
    "your_{}_here",
    "os.environ[{}]",
    "get_{}()",
    "xxxxxxxxxxxx",
    "********",
)
ASSIGNMENTS = ('{} = "{}"', "{}={}", "{}: {}", '"{}": "{}",', "{}='{}'")
ALPHANUMERIC = string.ascii_letters + string.digits
ALPHABETS = (
    ALPHANUMERIC,
    ALPHANUMERIC + "+/",
    ALPHANUMERIC + "-_",
    ALPHANUMERIC.lower(),
    ALPHANUMERIC.upper(),
)
N_INVENTED_WORDS = 2000


class Example(NamedTuple):
    """A training text and the secret it contains, if any."""

    text: str
    secret: str | None


def generate_examples(
    contexts: Sequence[tuple[str, str]], count: int, seed: int
) -> list[Example]:
    """Generate equal numbers of secrets and hard negatives, in the given contexts, among random words or alone."""
    rng = random.Random(seed)
    prose = [
        tuple(re.sub(r"\S*[\d_:=/]\S*", "", side) for side in context)
        for context in contexts
    ]
    words = [
        *PLAIN_NAMES,
        *(word for side, _ in prose for word in re.findall(r"\b[a-z]{3,}\b", side)),
    ]
    words += [
        _random_string(rng, string.ascii_lowercase + "aeiou" * 3, 3, 9)
        for _ in range(N_INVENTED_WORDS)
    ]
    examples = []
    for i in range(count):
        synthetic = tuple(" ".join(rng.choices(words, k=4)) for _ in range(2))
        before, after = rng.choice(
            [*rng.choices(prose or [synthetic], k=5), synthetic, ("", ""), ("\n", "\n")]
        )
        text, secret = (
            _generate_secret(rng, words)
            if i % 2
            else (_generate_hard_negative(rng, words), None)
        )
        examples.append(
            Example(
                f"{before.rstrip(' ')} {text} {after.lstrip(' ')}".strip(" "), secret
            )
        )
    return examples


def _generate_secret(rng: random.Random, words: Sequence[str]) -> Example:
    key = rng.choice(KEY_PREFIXES) + _random_string(rng, rng.choice(ALPHABETS), 20, 64)
    word = rng.choice(words)
    password = rng.choice(
        [_random_string(rng, ALPHANUMERIC, 4, 12), word, word.title()]
    )
    password += _random_string(rng, string.digits, 1, 4) + _random_string(
        rng, rng.choice(["!#$%&*", ALPHANUMERIC]), 0, 3
    )
    if rng.random() < 0.4:
        return Example(_random_assignment(rng, SECRET_NAMES, password), password)
    return Example(
        rng.choice(
            [
                key,
                key,
                f"Authorization: Bearer {key}",
                _random_assignment(rng, SECRET_NAMES, key),
            ]
        ),
        key,
    )


def _generate_hard_negative(rng: random.Random, words: Sequence[str]) -> str:
    tokens = rng.choices(words, k=rng.randint(2, 5))
    numbers = [
        _random_string(rng, string.digits, 1, 4) for _ in range(rng.randint(3, 5))
    ]
    value = rng.choice(
        [
            str(uuid.UUID(int=rng.getrandbits(128))),
            rng.choice(["", ".", "-", "/", ":"]).join(numbers),
            f"{tokens[0].upper()}-{numbers[0]}-{numbers[1]}",
            f"{tokens[0]}{numbers[0]}",
            f"{tokens[0]}.{numbers[0]}@{tokens[1]}.example.com",
            rng.choice(["/", "./", "https://example.com/"])
            + "/".join(tokens)
            + rng.choice(["", ".txt", "/v2"]),
            rng.choice([str.lower, str.upper])("_".join(tokens)),
            tokens[0] + "".join(word.title() for word in tokens[1:]),
            tokens[0],
        ]
    )
    placeholder = rng.choice(PLACEHOLDERS).format(
        rng.choice([str.lower, str.upper])(rng.choice(SECRET_NAMES))
    )
    variants = (
        value,
        _random_assignment(rng, [*PLAIN_NAMES, *tokens], value),
        _random_assignment(rng, SECRET_NAMES, placeholder),
    )
    return rng.choices(variants, weights=(5, 4, 1))[0]


def _random_assignment(rng: random.Random, names: Sequence[str], value: str) -> str:
    return rng.choice(ASSIGNMENTS).format(
        rng.choice([str.lower, str.upper])(rng.choice(names)), value
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
