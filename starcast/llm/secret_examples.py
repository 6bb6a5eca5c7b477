"""Synthetic training data and a baseline forest for users without labelled findings of their own.

The forest is trained on short texts that each contain one secret or one hard negative. All values
are randomly generated; none is a real credential. The value format, variable name, syntax,
surrounding words and file path vary independently. Candidates are extracted with the scanner's own
patterns, so training uses the same kinds of candidates as inference, including incidental matches.
"""

from __future__ import annotations

import base64
import random
import string
import textwrap
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starcast.llm.secret_features import load_vocabulary_words
from starcast.llm.secret_scan import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    SecretForest,
    find_candidates,
)

# Templates that assign a VALUE to a NAME in code, config files and headers.
_ASSIGNMENT_TEMPLATES = (
    *('NAME = "VALUE"', "NAME = 'VALUE'", 'NAME="VALUE"', "NAME=VALUE", "NAME = VALUE"),
    *('"NAME": "VALUE",', "NAME: VALUE", "NAME: 'VALUE'", "'NAME' => 'VALUE',"),
    *("export NAME=VALUE", 'const NAME = "VALUE";', "--NAME=VALUE", "X-NAME: VALUE"),
)

# Typical variable names for each type of value.
_KEY_NAMES = """
    api_key apikey key secret secret_key client_secret secret_access_key token access_token
    auth_token refresh_token auth credential credentials signing_key encryption_key private_key
""".split()
_PASSWORD_NAMES = (
    "password password passwd pwd pass passphrase secret credentials".split()
)
_DIGEST_NAMES = (
    "sha sha1 sha256 md5 checksum hash digest etag commit revision fingerprint".split()
)
_ID_NAMES = "id request_id trace_id user_id client_id order_id uuid guid transaction serial ref".split()
_NON_SECRET_NAMES = """
    primary_key sort_key foreign_key cache_key token_type token_url password_field password_label
    secret_name key_file auth_method
""".split()

# Words commonly used in placeholders for secrets.
_PLACEHOLDER_WORDS = "your example change replace insert dummy sample test fake placeholder enter".split()

# Templates for references in code and config files to a secret stored elsewhere.
_VARIABLE_TEMPLATES = (
    "${NAME}",
    "$NAME",
    "%NAME%",
    "{{NAME}}",
    "$(NAME)",
    "%(NAME)s",
    "{NAME}",
    "<NAME>",
)
_LOOKUP_TEMPLATES = (
    *(
        "process.env.NAME",
        "os.environ[NAME]",
        "os.getenv(NAME)",
        "settings.NAME",
        "self.NAME",
    ),
    *(
        "config.get(NAME)",
        "args.NAME",
        "get_NAME()",
        "request.headers[NAME]",
        "WORD.NAME;",
    ),
)

# Generic file paths, followed by typical paths for config, documentation, keys and checksums.
_GENERIC_PATHS = (
    "",
    "",
    "WORD",
    "src/WORD.py",
    "WORD/WORD.js",
    "lib/WORD.java",
    "WORD.com/WORD.html",
)
_CONFIG_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/WORD.sh",
    "settings.py",
    "compose.yaml",
)
_DOC_PATHS = (
    "README.md",
    "docs/WORD.md",
    "examples/WORD.py",
    ".env.example",
    "tutorial/WORD.rst",
)
_KEY_PATHS = (
    "secrets/WORD.key",
    "private/WORD.secret",
    ".credentials/WORD",
    "keys/WORD.token",
)
_CHECKSUM_PATHS = (
    "checksums/WORD.md5",
    "WORD.lock",
    "dist/WORD.sha256",
    "manifest/WORD.sum",
)


class RandomValueGenerator(random.Random):
    """Seeded generator of synthetic values and their surrounding context."""

    def __init__(self, seed: int, words: Iterable[str]):
        super().__init__(seed)
        self._words = sorted(words)

    def one(self, *templates: str) -> str:
        """Choose a template and replace each ``WORD`` with a random dictionary word."""
        text = self.choice(templates)
        while "WORD" in text:
            text = text.replace("WORD", self.choice(self._words), 1)
        return text

    def words(self, min_count: int, max_count: int) -> list[str]:
        """Sample a random number of dictionary words."""
        return self.choices(self._words, k=self.randint(min_count, max_count))

    def text(self, min_length: int, max_length: int, extra_chars: str = "") -> str:
        """Generate a random string of letters, digits and ``extra_chars``."""
        alphabet = string.ascii_letters + string.digits + extra_chars
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def hex(self) -> str:
        """Generate a hex string of a typical key or digest length."""
        digits = self.randbytes(self.choice((12, 16, 20, 20, 32, 64))).hex()
        return digits.upper() if self.random() < 0.2 else digits

    def opaque(self) -> str:
        """Generate an opaque string that could be either a key or an id."""
        return self.one(self.hex(), self.text(16, 40))

    def base64(self, *sizes: int) -> str:
        """Base64-encode random bytes, with the byte count chosen from ``sizes``."""
        return base64.b64encode(self.randbytes(self.choice(sizes))).decode()

    def lines(self) -> str:
        """Generate the line-wrapped body of a PEM key or certificate."""
        return "\n".join(
            textwrap.wrap(self.base64(48, 121, 294, 608, 1218), self.choice((64, 70)))
        )

    def uuid(self) -> str:
        """Generate a random UUID."""
        return str(uuid.UUID(bytes=self.randbytes(16), version=4))

    def joined(self, words: Sequence[str]) -> str:
        """Join words into an identifier in snake, upper snake, camel or kebab case."""
        snake = "_".join(words)
        camel = words[0] + "".join(map(str.title, words[1:]))
        return self.choice((snake, snake, snake.upper(), camel, "-".join(words)))

    def name(self, names: Sequence[str]) -> str:
        """Build an identifier from one of ``names``, sometimes prefixed with a dictionary word."""
        return self.joined(self.words(-1, 1) + self.one(*names).split("_"))

    def chatter(self) -> str:
        """Generate filler words, sometimes with hex fragments or other names, as in real code."""
        hex_fragment = self.hex()[: self.randint(1, 9)]
        other_name = self.one(*_KEY_NAMES, *_DIGEST_NAMES, *_ID_NAMES)
        words = [*self.words(0, 3), self.one(hex_fragment, other_name, "", "", "", "")]
        return " ".join(self.sample(words, len(words))).strip()

    def password(self) -> str:
        """Generate a human-style password: one or two words, digits and an optional symbol."""
        words = "".join(self.choice((word, word.title())) for word in self.words(1, 2))
        if self.random() < 0.2:
            words = words.translate(str.maketrans("aeos", "430$"))
        digits = self.choice((self.randrange(1000), self.randint(1950, 2030)))
        separator, symbol = self.one(*"_@", *[""] * 8), self.one(*"!!#", *[""] * 5)
        return f"{words}{separator}{digits}{symbol}".ljust(8, "1")

    def provider_token(self) -> str:
        """Generate a token with a well-known provider's prefix."""
        return self.one(
            f"{self.one('ghp_', 'gho_', 'npm_', 'hf_', 'sk-', 'sk_live_')}{self.text(24, 48)}",
            f"{self.one('AIza', 'glpat-', 'sk-proj-', 'pypi-')}{self.text(20, 60, '-_')}",
            f"xoxb-{self.getrandbits(40)}-{self.getrandbits(42)}-{self.text(24, 24)}",
            f"AKIA{self.text(16, 16).upper()}",
        )

    def web_token(self) -> str:
        """Generate a string formatted like a signed JSON Web Token (JWT)."""
        header = self.one("eyJhbGciOiJ", "eyJ0eXAiOiJKV1Qi") + self.text(9, 40)
        return f"{header}.eyJ{self.text(30, 200)}.{self.text(43, 86, '-_')}"

    def stand_in(self) -> str:
        """Generate a placeholder such as ``your_api_key_here``."""
        name_parts = self.one(*_KEY_NAMES, *_PASSWORD_NAMES, "me", "WORD").split("_")
        return self.joined(
            [self.one(*_PLACEHOLDER_WORDS), *name_parts, *self.choice(([], ["here"]))]
        )

    def blanked(self) -> str:
        """Generate a secret masked with a single repeated character."""
        prefix = self.one("", "", "", "", self.provider_token()[:4])
        return prefix + self.one(*"xxX*0.") * self.randint(8, 40)

    def counting(self) -> str:
        """Generate sequential characters, as often used in example values."""
        sequence = self.one(
            string.digits, "0123456789abcdef", string.ascii_letters, "abcd1234"
        )
        return (sequence * 8)[self.randrange(2) :][: self.randint(12, 40)]

    def reference(self, templates: Sequence[str]) -> str:
        """Generate a reference to a secret by substituting its name into one of ``templates``."""
        return self.one(*templates).replace(
            "NAME", self.name(_KEY_NAMES + _PASSWORD_NAMES).replace("-", "_")
        )


class ExampleFamily(NamedTuple):
    """An example category: label, value generator, variable names or ``VALUE`` templates, and paths."""

    is_secret: bool
    value: Callable[[RandomValueGenerator], str]
    settings: Sequence[str]
    paths: Sequence[str] = _GENERIC_PATHS


def _secret_family(
    value_fn: Callable[[RandomValueGenerator], str], *contexts: str
) -> ExampleFamily:
    return ExampleFamily(
        True,
        value_fn,
        contexts,
        _GENERIC_PATHS * 3 + _CONFIG_PATHS + _KEY_PATHS + _DOC_PATHS[:2],
    )


def _non_secret_family(
    value_fn: Callable[[RandomValueGenerator], str], *contexts: str
) -> ExampleFamily:
    return ExampleFamily(
        False,
        value_fn,
        contexts,
        _GENERIC_PATHS * 3 + _DOC_PATHS + _CHECKSUM_PATHS + _CONFIG_PATHS[:2],
    )


def _pem_templates(*labels: str) -> list[str]:
    return [
        f"-----BEGIN {label}-----\nVALUE\n-----END {label}-----" for label in labels
    ]


_BARE_TEMPLATES = ("VALUE",) * 6
_HEADER_TEMPLATES = (
    "Authorization: Bearer VALUE",
    '"Authorization": "Basic VALUE"',
    "X-Api-Key: VALUE",
)
_URL_TEMPLATES = tuple(
    f"{scheme}://WORD:VALUE@WORD.com/WORD" for scheme in ("postgres", "https", "amqp")
)

FAMILIES = {
    "hex key": _secret_family(RandomValueGenerator.hex, *_KEY_NAMES),
    "random key": _secret_family(lambda rng: rng.text(16, 50), *_KEY_NAMES),
    "small key": _secret_family(lambda rng: rng.text(16, 40, "-").lower(), *_KEY_NAMES),
    "capital key": _secret_family(
        lambda rng: "-".join(rng.text(5, 5).upper() for _ in range(5)), *_KEY_NAMES
    ),
    "base64 key": _secret_family(
        lambda rng: rng.base64(16, 24, 30, 32, 64), *_KEY_NAMES
    ),
    "uuid key": _secret_family(RandomValueGenerator.uuid, *_KEY_NAMES),
    "named provider token": _secret_family(
        RandomValueGenerator.provider_token, *_KEY_NAMES, *_HEADER_TEMPLATES
    ),
    "bare provider token": _secret_family(
        RandomValueGenerator.provider_token, "WORD", *_BARE_TEMPLATES
    ),
    "token in a call": _secret_family(
        RandomValueGenerator.provider_token, 'WORD("VALUE")', "echo VALUE", "`VALUE`"
    ),
    "key in a query": _secret_family(
        RandomValueGenerator.opaque,
        *(f"https://WORD.com/WORD?{k}=VALUE" for k in _KEY_NAMES),
    ),
    "web token": _secret_family(
        RandomValueGenerator.web_token,
        "token",
        "jwt",
        "WORD",
        *_HEADER_TEMPLATES,
        *_BARE_TEMPLATES[:3],
    ),
    "header": _secret_family(
        lambda rng: rng.one(rng.hex(), rng.base64(18, 25), rng.web_token()),
        *_HEADER_TEMPLATES,
    ),
    "private key": _secret_family(
        RandomValueGenerator.lines, *_pem_templates("PRIVATE KEY", "RSA PRIVATE KEY")
    ),
    "ssh key": _secret_family(
        RandomValueGenerator.lines,
        *_pem_templates("OPENSSH PRIVATE KEY", "EC PRIVATE KEY"),
    ),
    "random password": _secret_family(
        lambda rng: rng.text(8, 20, "!@#$%^&*"), *_PASSWORD_NAMES
    ),
    "wordy password": _secret_family(RandomValueGenerator.password, *_PASSWORD_NAMES),
    "plain password": _secret_family(
        lambda rng: rng.one("WORDWORD", rng.one("WORDWORD").title()), *_PASSWORD_NAMES
    ),
    "passphrase": _secret_family(
        lambda rng: rng.one("", "-").join(rng.words(3, 5)), *_PASSWORD_NAMES
    ),
    "random password in url": _secret_family(
        lambda rng: rng.text(8, 24), *_URL_TEMPLATES
    ),
    "wordy password in url": _secret_family(
        lambda rng: rng.password().replace("@", ""), *_URL_TEMPLATES
    ),
    "key file": ExampleFamily(
        True,
        lambda rng: rng.one(rng.hex(), rng.base64(24, 32)),
        _BARE_TEMPLATES,
        _KEY_PATHS,
    ),
    "checksum file": ExampleFamily(
        False,
        lambda rng: rng.one(rng.hex(), rng.base64(24, 32)),
        _BARE_TEMPLATES,
        _CHECKSUM_PATHS,
    ),
    "named digest": _non_secret_family(RandomValueGenerator.hex, *_DIGEST_NAMES),
    "cited digest": _non_secret_family(
        RandomValueGenerator.hex,
        *(f"{name} VALUE" for name in _DIGEST_NAMES),
        *_BARE_TEMPLATES,
    ),
    "base64 digest": _non_secret_family(
        lambda rng: rng.base64(16, 20, 32, 64), *_DIGEST_NAMES, "integrity"
    ),
    "integrity": _non_secret_family(
        lambda rng: f"{rng.one('sha256', 'sha384', 'sha512')}-{rng.base64(32, 48, 64)}",
        "integrity",
    ),
    "embedded file": _non_secret_family(
        lambda rng: rng.one("iVBORw0KGgo", "/9j/", "") + rng.base64(*range(24, 900)),
        *(
            'src="data:image/png;base64,VALUE"',
            "data:WORD/WORD;base64,VALUE",
            "image",
            "data",
        ),
    ),
    "attachment": _non_secret_family(
        lambda rng: rng.base64(57), "Content-Transfer-Encoding: base64\nVALUE"
    ),
    "encoded data": _non_secret_family(
        lambda rng: rng.base64(*range(70, 900)), "content", "payload", "WORD"
    ),
    "public key": _non_secret_family(
        lambda rng: rng.base64(32, 51, 279), "public_key", "ssh-rsa VALUE"
    ),
    "certificate": _non_secret_family(
        RandomValueGenerator.lines,
        *_pem_templates("CERTIFICATE", "PUBLIC KEY", "RSA PUBLIC KEY"),
    ),
    "signature": _non_secret_family(
        RandomValueGenerator.lines,
        *_pem_templates("SIGNATURE", "CERTIFICATE REQUEST", "PGP MESSAGE"),
    ),
    "hex id": _non_secret_family(RandomValueGenerator.hex, *_ID_NAMES, "WORD"),
    "uuid": _non_secret_family(
        RandomValueGenerator.uuid, *_ID_NAMES, "WORD", *_BARE_TEMPLATES
    ),
    "random id": _non_secret_family(
        lambda rng: rng.text(16, 40),
        *_ID_NAMES,
        "request id VALUE",
        "WORD",
        *_BARE_TEMPLATES,
    ),
    "typed id": _non_secret_family(
        lambda rng: rng.one("req_", "cus_", "WORD_") + rng.text(14, 28),
        *_ID_NAMES,
        *_BARE_TEMPLATES,
    ),
    "stand-in for a key": _non_secret_family(
        RandomValueGenerator.stand_in, *_KEY_NAMES, *_HEADER_TEMPLATES
    ),
    "stand-in for a password": _non_secret_family(
        RandomValueGenerator.stand_in, *_PASSWORD_NAMES, *_URL_TEMPLATES
    ),
    "blanked key": _non_secret_family(RandomValueGenerator.blanked, *_KEY_NAMES),
    "blanked password": _non_secret_family(
        RandomValueGenerator.blanked, *_PASSWORD_NAMES, *_URL_TEMPLATES
    ),
    "counting key": _non_secret_family(RandomValueGenerator.counting, *_KEY_NAMES),
    "alphabet": _non_secret_family(
        RandomValueGenerator.counting,
        "alphabet",
        "digits",
        "WORD",
        *_BARE_TEMPLATES[:2],
    ),
    "variable": _non_secret_family(
        lambda rng: rng.reference(_VARIABLE_TEMPLATES),
        *_KEY_NAMES,
        *_PASSWORD_NAMES,
        *_URL_TEMPLATES,
    ),
    "lookup": _non_secret_family(
        lambda rng: rng.reference(_LOOKUP_TEMPLATES), *_KEY_NAMES, *_PASSWORD_NAMES
    ),
    "name of a secret": _non_secret_family(
        lambda rng: rng.reference(["NAME"]),
        *_KEY_NAMES,
        *_PASSWORD_NAMES,
        *_URL_TEMPLATES,
    ),
    "name of a field": _non_secret_family(
        lambda rng: rng.joined(rng.words(1, 3)), *_NON_SECRET_NAMES, "key"
    ),
    "identifier": _non_secret_family(
        lambda rng: rng.joined(rng.words(2, 5)) + rng.one("", "V2"), "WORD", "VALUE"
    ),
    "handle": _non_secret_family(
        RandomValueGenerator.password,
        "user",
        "username",
        "login",
        "name",
        "host",
        "WORD",
    ),
    "location": _non_secret_family(
        lambda rng: rng.one(
            "/WORD/v2/WORD/WORD", "WORD.WORD.com", "./WORD/WORD.json", "WORD/WORD"
        ),
        *("path", "url", "WORD", "https://WORD.com/VALUE", *_NON_SECRET_NAMES[-3:]),
    ),
    "link": _non_secret_family(
        RandomValueGenerator.opaque, "https://WORD.com/WORD/VALUE"
    ),
    "id in a query": _non_secret_family(
        RandomValueGenerator.opaque,
        "https://WORD.com/WORD?WORD=VALUE",
        "/WORD?id=VALUE",
    ),
    "file name": _non_secret_family(
        lambda rng: rng.text(16, 32, "_"), "/WORD/VALUE.png", "VALUE.js", "file"
    ),
    "number": _non_secret_family(
        lambda rng: rng.one(*".-:", "").join(
            str(rng.randrange(2030)) for _ in range(4)
        ),
        *("version", "date", "timestamp", "WORD"),
    ),
}


def generate_synthetic_texts(
    words: Iterable[str],
    families: Mapping[str, ExampleFamily] = FAMILIES,
    each: int = 180,
    seed: int = 0,
) -> pa.Table:
    """Generate ``each`` documents per family, with one value at offsets ``[first, last)`` in each."""
    rng, rows = RandomValueGenerator(seed, words), []
    for family_name, family in [*families.items()] * each:
        context = rng.one(*family.settings)
        value = family.value(rng)
        if "VALUE" not in context:
            context = rng.choice(_ASSIGNMENT_TEMPLATES).replace(
                "NAME", rng.name([context])
            )
        before, _, after = context.rpartition("VALUE")
        before = rng.chatter() + rng.choice(" \n") + before
        after += rng.choice(" \n") + rng.chatter()
        rows.append(
            {
                "doc_id": len(rows),
                "text": before + value + after.rstrip(),
                "source": rng.one(*family.paths),
                "family": family_name,
                "is_secret": family.is_secret,
                "first": len(before),
                "last": len(before + value),
            }
        )
    return pa.Table.from_pylist(rows)


def label_findings(synthetic_df: DataFrame) -> DataFrame:
    """Label the candidates in ``generate_synthetic_texts`` output: 1 if they overlap a secret.

    Manually labelled findings can be appended to the result before fitting.
    """
    candidates = find_candidates(synthetic_df)
    label_expr = "int(is_secret AND start < last AND end > first) AS label"
    return candidates.join(synthetic_df, "doc_id").selectExpr(
        *candidates.columns, label_expr
    )


def fit_baseline_forest(
    spark: SparkSession,
    tokenizer_file: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> SecretForest:
    """Fit a forest on all ``FAMILIES``, using the tokenizer's vocabulary words as the dictionary."""
    words = load_vocabulary_words(tokenizer_file)
    synthetic_df = spark.createDataFrame(generate_synthetic_texts(words))
    return SecretForest.fit(label_findings(synthetic_df), words, settings)
