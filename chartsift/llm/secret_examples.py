"""Synthetic credentials and hard negatives, injected into real texts to train a tagger.

Training on regex matches alone would only teach the tagger what the patterns already detect. All
values are randomly generated; none is a real credential.
"""

import random
import string
import uuid

ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/"
# Private key labels used in PEM files.
KEY_LABELS = "PRIVATE KEY", "RSA PRIVATE KEY", "EC PRIVATE KEY", "OPENSSH PRIVATE KEY"
# Publicly documented access token prefixes.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "sk-",
    "sk_live_",
    "AIza",
    "hf_",
    "npm_",
)
# Variable names for credentials and for non-sensitive settings.
SECRET_NAMES = (
    "password",
    "pwd",
    "passphrase",
    "client_secret",
    "SECRET_KEY",
    "access_key",
    "private_key",
    "apiKey",
    "auth",
    "credentials",
    "session_cookie",
    "REFRESH_TOKEN",
)
NON_SECRET_NAMES = (
    "name",
    "path",
    "version",
    "request_id",
    "host",
    "handler",
    "created",
    "LOG_LEVEL",
)
NON_SECRET_WORDS = (
    "user",
    "config",
    "request",
    "default",
    "value",
    "service",
    "table",
    "read",
    "file",
)
ASSIGNMENT_TEMPLATES = (
    "{} = {}",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}'",
    "export {}={}",
    "--{} {}",
)
# Non-assignment contexts for secrets, and snippets that mention secrets without containing one.
CONTEXT_TEMPLATES = (
    "Authorization: Bearer {}",
    "postgres://admin:{}@db.example.org/main",
    "the password is {}",
    "use the key {}.",
)
NON_SECRET_SNIPPETS = (
    "password = None",
    "token = get_token()",
    "secret = os.environ[NAME]",
    "api_key: ${API_KEY}",
    "the password is required",
    "the key difference",
    "authorization is granted",
)


def generate_secret(rng: random.Random) -> tuple[str, str, str]:
    """Generate a synthetic secret with its context, as ``(prefix, secret, suffix)``."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    if rng.random() < 0.08:
        label = rng.choice(KEY_LABELS)
        lines = [random_string(BASE64, 64, 64) for _ in range(rng.randint(1, 8))]
        body = "\n".join(
            [*lines, random_string(BASE64, 8, 60) + random_string("=", 0, 2)]
        )
        return f"-----BEGIN {label}-----\n", body, f"\n-----END {label}-----"
    prefixed_tokens = (
        rng.choice(TOKEN_PREFIXES) + random_string(ALPHANUMERIC, 24, 48),
        "eyJ" + ".".join(random_string(ALPHANUMERIC + "_-", 20, 60) for _ in range(3)),
    )
    if rng.random() < 0.2:
        return "", rng.choice(prefixed_tokens), rng.choice(["", ".", ","])
    generic_secrets = (
        random_string(ALPHANUMERIC, 12, 40),
        random_string(BASE64, 22, 64) + random_string("=", 0, 2),
        random_string(string.digits + "ABCDEF", 20, 64),
        random_string(string.ascii_lowercase + string.digits, 16, 40),
    )
    assignment = rng.choice(ASSIGNMENT_TEMPLATES).format(rng.choice(SECRET_NAMES), "{}")
    prefix, suffix = (
        assignment if rng.random() < 0.7 else rng.choice(CONTEXT_TEMPLATES)
    ).split("{}")
    return prefix, rng.choice(prefixed_tokens + generic_secrets), suffix


def generate_hard_negative(rng: random.Random) -> str:
    """Generate a snippet of technical text that contains no secret."""
    words = rng.choices(NON_SECRET_WORDS, k=rng.randint(2, 5))
    value = rng.choice(
        [
            "".join(map(str.title, words)) + rng.choice(["", "2", "V1"]),
            "_".join(words).upper(),
            "-".join(words),
            f"https://example.org/{'/'.join(words)}/{rng.randrange(10_000)}",
            str(uuid.UUID(int=rng.getrandbits(128))),
            ".".join(str(rng.randrange(30)) for _ in words),
            f"20{rng.randint(10, 30)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T10:15:00Z",
        ]
    )
    setting = rng.choice(ASSIGNMENT_TEMPLATES).format(
        rng.choice(NON_SECRET_NAMES), value
    )
    return rng.choice([value, setting, rng.choice(NON_SECRET_SNIPPETS)])
