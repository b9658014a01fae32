"""Synthetic credentials and hard negatives for training the secret tagger.

Real leaks are too rare, and too sensitive, to keep as training data. Every value here is randomly
generated in a publicly documented format, and none is a working credential.
"""

from __future__ import annotations

import random
import string

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = string.hexdigits[:16]

# Service-specific token prefixes.
_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "pypi-",
)

# Config keys that hold secrets, and some that do not.
_SECRET_NAMES = (
    "password passwd pwd passphrase secret token key apikey api_key access_key secret_key "
    "private_key client_secret auth auth_token credentials db_pass"
).split()
_NON_SECRET_NAMES = "name user host port version path mode color title id timeout language class".split()

# Each template is a (prefix, suffix) pair that surrounds the value.
_ASSIGNMENT_TEMPLATES = (
    ("{} = ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{} => '", "';"),
    ("export {}=", "\n"),
    ("--{} ", ""),
    ("<{}>", "</value>"),
    ("my {} is ", "."),
)
_AUTH_HEADER_TEMPLATES = (
    ("Authorization: Bearer ", ""),
    ("Authorization: Basic ", ""),
    ("bearer ", ""),
)
_BARE_TEMPLATES = (("", ""), ("", ""), ("", "."), ("", ","), ('"', '"'), ("(", ")"))

_PLACEHOLDER_VALUES = (
    "null None true ${VALUE} <hidden> ******** ... wrong expired".split()
)
_FILLER_WORDS = "account server example update request handler mail news report default shop index".split()


def generate_credential(rng: random.Random) -> tuple[str, str, str]:
    """Generate a synthetic secret with its context, as ``(prefix, secret, suffix)``."""
    name = rng.choice([str, str, str.upper, str.title])(rng.choice(_SECRET_NAMES))
    scheme, user, host = rng.choice(
        ["postgres", "mysql", "https", "amqp"]
    ), *rng.sample(_FILLER_WORDS, 2)
    url_template = (f"{scheme}://{user}:", f"@{host}.example.com/{user}")
    (prefix, suffix), value = rng.choice(
        [
            (rng.choice(_ASSIGNMENT_TEMPLATES), _random_token(rng)),
            (rng.choice(_ASSIGNMENT_TEMPLATES), _random_token(rng)),
            (rng.choice(_ASSIGNMENT_TEMPLATES), _random_password(rng)),
            (rng.choice(_BARE_TEMPLATES), _random_token(rng)),
            (rng.choice(_BARE_TEMPLATES), _random_token(rng)),
            (rng.choice(_AUTH_HEADER_TEMPLATES), _random_token(rng)),
            (url_template, _random_password(rng)),
        ]
    )
    return prefix.format(name), value, suffix


def generate_hard_negative(rng: random.Random) -> str:
    """Generate non-sensitive text that resembles a secret or its context."""
    word1, word2, word3 = rng.sample(_FILLER_WORDS, 3)
    value = rng.choice(
        [
            f"{word1}.{word2}{rng.randrange(999)}@example.com",
            f"https://www.example.org/{word1}/{rng.randrange(10**5)}?{word2}={word3}",
            f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}",
            f"20{rng.randrange(30):02}-0{rng.randrange(1, 9)}-17T08:{rng.randrange(60):02}:00Z",
            ".".join(str(rng.randrange(256)) for _ in range(rng.randint(2, 4))),
            "-".join(_random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12)),
            "".join(map(str.title, rng.sample(_FILLER_WORDS, rng.randint(2, 4)))),
            f"{word1}_{word2}{word3.title()}()",
            f"{word1}{rng.randrange(100)}",
            "#" + _random_string(rng, _HEX, 6),
            _random_string(rng, string.digits, rng.randint(4, 18)),
            word1,
        ]
    )
    prefix, suffix = rng.choice(_ASSIGNMENT_TEMPLATES)
    return rng.choice(
        [
            value,
            value,
            prefix.format(rng.choice(_NON_SECRET_NAMES)) + value + suffix,
            prefix.format(rng.choice(_SECRET_NAMES))
            + rng.choice(_PLACEHOLDER_VALUES)
            + suffix,
            f"the {rng.choice(_SECRET_NAMES)} {rng.choice(['is', 'of', 'for', 'and'])} {word1}",
        ]
    )


def generate_filler(rng: random.Random) -> str:
    """Generate a short, possibly empty string of filler words."""
    return " ".join(rng.choices(_FILLER_WORDS, k=rng.randrange(12)))


def _random_token(rng: random.Random) -> str:
    length = rng.randint(20, 48)
    jwt_segments = (
        _random_string(rng, _ALPHANUMERIC + "-_", rng.randint(17, 43)) for _ in range(3)
    )
    return rng.choice(
        [
            rng.choice(_PREFIXES) + _random_string(rng, _ALPHANUMERIC, length),
            rng.choice(_PREFIXES) + _random_string(rng, _ALPHANUMERIC, length),
            _random_string(rng, _ALPHANUMERIC, length),
            _random_string(rng, _ALPHANUMERIC + "+/", length) + "=" * rng.randrange(3),
            rng.choice([str.lower, str.upper])(
                _random_string(rng, _ALPHANUMERIC + string.digits, length)
            ),
            "eyJ{}.eyJ{}.{}".format(*jwt_segments),
        ]
    )


def _random_password(rng: random.Random) -> str:
    word = rng.choice([str, str.title])(
        _random_string(rng, string.ascii_lowercase, rng.randint(5, 9))
    )
    random_chars = _random_string(rng, _ALPHANUMERIC + "!#$%", rng.randint(8, 16))
    return rng.choice(
        [word + str(rng.randrange(10 ** rng.randint(1, 4))), random_chars]
    )


def _random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
