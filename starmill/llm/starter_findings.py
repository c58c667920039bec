"""Synthetic labelled findings for training the secret scanner until reviewed findings are available.

Every value is random or a placeholder; none is a real credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmill.llm.secret_scan import (
    CONTEXT_CHARACTERS,
    COMMON_WORDS,
    BENIGN_WORDS,
    REPLACEMENT,
    SECRET_WORDS,
)
from starmill.operators.frames import create_local_df

COLUMNS = {
    "value": "string",
    "before": "string",
    "after": "string",
    "path": "string",
    "is_secret": "boolean",
}

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits

# (prefix, alphabet, number of random characters) for each credential format.
ISSUER_TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase, 16),
    ("ghp_", BASE62, 36),
    ("glpat-", BASE62, 20),
    ("AIza", BASE62 + "_-", 35),
    ("xoxb-", BASE62 + "-", 50),
    ("sk_live_", BASE62, 24),
    ("eyJ", BASE62 + "._-", 150),
    ("-----BEGIN PRIVATE KEY-----", BASE62 + "+/\n", 600),
)

# Assignment syntaxes as (separator between name and value, suffix after the value).
ASSIGNMENTS = (
    ("=", ""),
    (": ", ""),
    (" = ", ""),
    (' = "', '"'),
    ("='", "'"),
    ('": "', '",'),
    (" ", ""),
)

SENSITIVE_PATHS = (".env", "config/production.yml", "deploy/values.yaml")
BENIGN_PATHS = ("docs/setup.md", "tests/test_client.py", "yarn.lock")
NEUTRAL_PATHS = ("", "forum", "src/main.py", "web")


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate fake credentials and common false positives, each in a typical context."""
    generator = _FindingGenerator(seed)
    findings = (generator.finding(is_secret=i % 2 == 0) for i in range(count))
    # A random forest samples per partition, so a single partition makes training reproducible across clusters.
    return create_local_df(spark, findings, COLUMNS).coalesce(1)


class _FindingGenerator(random.Random):
    def finding(self, is_secret: bool) -> tuple[str, str, str, str, bool]:
        value, (before, after) = self.credential() if is_secret else self.look_alike()
        indicative_paths = (
            SENSITIVE_PATHS if is_secret == (self.random() < 0.75) else BENIGN_PATHS
        )
        before = f"{self.prose()} {before}"
        after = f"{after} {self.prose()}"
        path = self.choice(indicative_paths + NEUTRAL_PATHS)
        return (
            value,
            before[-CONTEXT_CHARACTERS:],
            after[:CONTEXT_CHARACTERS],
            path,
            is_secret,
        )

    def credential(self) -> tuple[str, tuple[str, str]]:
        prefix, alphabet, length = self.choice(ISSUER_TOKEN_FORMATS)
        weak_password = f"{self.word().title()}{self.randrange(10, 9999)}{self.choice(('', '!', '#'))}"
        password = self.choice(
            (weak_password, self.run(BASE62 + "!#*-_", 8, 24), self.run(HEX, 8, 24))
        )
        key = self.choice(
            (self.run(HEX, 16, 64), self.run(HEX, 40), self.run(BASE62 + "+/", 20, 64))
        )
        return self.choice(
            (
                (prefix + self.run(alphabet, length), ("", "")),
                (
                    prefix + self.run(alphabet, length),
                    self.named(self.choice((SECRET_WORDS, "id", self.word()))),
                ),
                (password, self.named(SECRET_WORDS)),
                (key, self.named(SECRET_WORDS)),
                (password, self.in_url()),
            )
        )

    def look_alike(self) -> tuple[str, tuple[str, str]]:
        words = self.sample(COMMON_WORDS, self.randint(2, 5))
        name = self.choice(
            (
                "".join(map(str.title, words)),
                "_".join(words).upper(),
                *(s.join(words) for s in "_-./"),
            )
        )
        masked_value = self.choice("x*0X") * self.randint(6, 40)
        placeholder = self.choice(
            (name, f"<{name}>", f"${{{name}}}", f"{name}()", masked_value, REPLACEMENT)
        )
        identifier = str(uuid.UUID(int=self.getrandbits(128)))
        digest = self.choice(
            (
                self.run(HEX, 8, 64),
                self.run(HEX, 40),
                self.run(BASE62 + "+/", 20, 88),
                identifier,
            )
        )
        long_word = self.word(self.randint(3, 14))
        email = f"{self.word()}.{self.randrange(99)}@{self.word()}.example"
        url_path = f"{self.word()}/{self.word()}-{self.randrange(10**6)}"
        text = self.choice(
            (
                name,
                long_word,
                long_word.upper(),
                self.run(string.digits + ".-", 6, 22),
                email,
                url_path,
            )
        )
        neutral_context = self.choice((("", ""), self.named(self.word())))
        return self.choice(
            (
                (
                    placeholder,
                    self.choice(
                        (
                            self.named(SECRET_WORDS),
                            self.named(SECRET_WORDS),
                            self.in_url(),
                        )
                    ),
                ),
                (digest, self.named(BENIGN_WORDS)),
                (digest, neutral_context),
                (text, neutral_context),
            )
        )

    def named(self, name_pattern: str) -> tuple[str, str]:
        name = self.choice(("", "", f"{self.word()}_")) + self.choice(
            name_pattern.split("|")
        )
        separator, suffix = self.choice(ASSIGNMENTS)
        return self.choice((name, name.upper())) + separator, suffix

    def in_url(self) -> tuple[str, str]:
        return f"https://{self.word()}:", f"@{self.word()}.example/"

    def run(self, alphabet: str, min_length: int, max_length: int | None = None) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def word(self, syllables: int = 2) -> str:
        return "".join(
            self.run("bcdfghlmnprst", 1, 2) + self.choice("aeiou")
            for _ in range(syllables)
        )

    def prose(self) -> str:
        return (
            " ".join(
                self.choice((self.word(), self.choice(COMMON_WORDS))) for _ in range(5)
            )
            + f" {self.word()}"
        )
