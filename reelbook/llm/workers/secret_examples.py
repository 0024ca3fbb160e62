"""Build labelled secret tagger data by injecting synthetic secrets and negatives into real text."""

import base64
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa

_ALPHANUMERIC = string.ascii_letters + string.digits

# Provider-specific API key prefixes, and suffixes of variable names that hold secrets.
_KEY_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- sk- sk_live_ sk_test_ xoxb- AIza hf_ npm_ SG.".split()
)
_SECRET_NAMES = (
    """password passwd pwd pass passphrase secret token key api_key apikey auth
    access_key secret_key private_key client_secret credential credentials""".split()
)
_NAME_PREFIXES = ["", "", "", "db_", "aws_", "app.", "smtp_", "x-", "service_"]

# Variable names that hold benign values, and placeholders used instead of real secrets.
_PLAIN_NAMES = (
    "name user host port id version path url date title mode email order build".split()
)
_PLACEHOLDERS = (
    "null None true required ${SECRET} <your-key> os.environ[name] ********".split()
)

# Assignment templates, followed by templates whose value is always a secret.
_ASSIGNMENTS = [
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}='{value}';",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "the {name} is {value}",
    "my {name} is {value}.",
    "https://api.example.com/v1?{name}={value}&page=2",
]
_CREDENTIAL_TEMPLATES = [
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://admin:{value}@db.example.com:5432/main",
    "https://user:{value}@example.org/repo.git",
]
_BARE_TEMPLATES = [
    "{value}",
    "{value}",
    "{value}.",
    "{value},",
    "({value})",
    '"{value}"',
]


def plant_batches(
    n_plants: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Inject `n_plants` snippets between the words of each `text` and record the secret `spans`."""
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        rows = [
            _inject_snippets(row["text"], n_plants, Random(row["lot"]))
            for row in batch.to_pylist()
        ]
        texts = pa.array([text for text, _ in rows], pa.string())
        spans = pa.array([spans for _, spans in rows], span_type)
        yield pa.record_batch(
            {"text": texts, "file_kind": batch["file_kind"], "spans": spans}
        )


def _inject_snippets(
    text: str, n_plants: int, rng: Random
) -> tuple[str, list[tuple[int, int]]]:
    boundaries = [0, *(match.end() for match in re.finditer(r"\s", text))]
    words = re.findall(r"\b[^\W\d_]{2,20}\b", text) or _PLAIN_NAMES
    parts, spans, length, cursor = [], [], 0, 0
    for offset in sorted(rng.choices(boundaries, k=n_plants)):
        is_secret = rng.random() < 0.5
        template, name, value = (
            _random_secret(rng, words)
            if is_secret
            else _random_negative_example(rng, words)
        )
        prefix, suffix = template.replace("{name}", name).split("{value}")
        prefix = text[cursor:offset] + prefix
        suffix = suffix + rng.choice(" \n")
        if is_secret:
            spans.append((length + len(prefix), length + len(prefix) + len(value)))
        parts += prefix, value, suffix
        length = length + len(prefix) + len(value) + len(suffix)
        cursor = offset
    return "".join(parts) + text[cursor:], spans


def _random_secret(rng: Random, words: list[str]) -> tuple[str, str, str]:
    """Return a secret's (template, name, value). Keys may appear bare; passwords need context."""
    templates = _ASSIGNMENTS + _CREDENTIAL_TEMPLATES
    if rng.random() < 0.3:
        return (
            rng.choice(templates),
            _random_secret_name(rng),
            _random_password(rng, words),
        )
    return (
        rng.choice(templates + _BARE_TEMPLATES),
        _random_secret_name(rng),
        _random_key(rng),
    )


def _random_negative_example(rng: Random, words: list[str]) -> tuple[str, str, str]:
    if rng.random() < 0.3:
        value = rng.choice(rng.choice([_PLACEHOLDERS, words]))
        return (
            rng.choice([*_ASSIGNMENTS, "{name} {value}"]),
            _random_secret_name(rng),
            value,
        )
    template = rng.choice(rng.choice([_ASSIGNMENTS, _BARE_TEMPLATES]))
    return template, rng.choice(_PLAIN_NAMES), _random_benign_value(rng, words)


def _random_secret_name(rng: Random) -> str:
    name = rng.choice(_NAME_PREFIXES) + rng.choice(_SECRET_NAMES)
    return rng.choice([name, name, name.upper(), name.title()])


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_key(rng: Random) -> str:
    url_safe = _ALPHANUMERIC + "-_"
    return rng.choice(
        [
            rng.randbytes(rng.choice([12, 16, 20, 32])).hex(),
            base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode(),
            _random_string(rng, _ALPHANUMERIC, 20, 48),
            rng.choice(_KEY_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 40),
            rng.choice(_KEY_PREFIXES) + _random_string(rng, url_safe, 20, 40) + "x",
            rng.choice(["AKIA", "ASIA"]) + base64.b32encode(rng.randbytes(10)).decode(),
            "eyJ"
            + ".".join(_random_string(rng, url_safe, 16, 44) + "0" for _ in range(3)),
        ]
    )


def _random_password(rng: Random, words: list[str]) -> str:
    word, symbol, number = (
        rng.choice(words),
        rng.choice("!#$%*-_"),
        rng.randint(1, 9999),
    )
    parts = [_random_string(rng, _ALPHANUMERIC, 4, 9) for _ in range(2)]
    return rng.choice(
        [
            f"{word}{number}",
            f"{word.title()}{symbol}{number}",
            "".join(parts),
            symbol.join(parts),
        ]
    )


def _random_benign_value(rng: Random, words: list[str]) -> str:
    word1, word2, word3 = rng.choices(words, k=3)
    a, b, c, d = (rng.randint(1, 255) for _ in range(4))
    return rng.choice(
        [
            word1,
            f"{word1}{a}",
            f"{word1}_{word2}_{word3}".upper(),
            f"{word1.lower()}{word2.title()}{word3.title()}",
            f"{word1}.{a}@{word2}{b % 10}.example.com",
            f"https://{word1}.example.org/{word2}/{a}{b}?{word3}={c}",
            f"/usr/{word1}/{word2}_{a}.txt",
            f"{a}.{b}.{c}.{d}",
            f"v{a % 10}.{b % 20}.{c}",
            f"+1 ({a:03}) 555-{b * c % 10000:04}",
            f"20{a % 30:02}-{b % 12 + 1:02}-{c % 28 + 1:02}T{d % 24:02}:{a % 60:02}:00Z",
            str(uuid.UUID(int=rng.getrandbits(128))),
            _random_string(rng, string.digits, 1, 15),
        ]
    )
