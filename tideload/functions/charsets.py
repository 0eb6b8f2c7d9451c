"""Charset names: the accepted spellings and their Java and Python codecs.

``cp949`` is the extended Korean code page (Unified Hangul Code); Java's own
``cp949`` alias is a different charset, so Spark is given ``x-windows-949``.
"""

from __future__ import annotations

# accepted name -> (Java charset for Spark, Python codec)
CHARSETS = {
    "utf-8": ("UTF-8", "utf-8"), "utf8": ("UTF-8", "utf-8"),
    "euc-kr": ("EUC-KR", "euc_kr"), "euckr": ("EUC-KR", "euc_kr"),
    "cp949": ("x-windows-949", "cp949"), "ms949": ("x-windows-949", "cp949"),
}


class UnknownCharset(ValueError):
    """A charset name outside the accepted list."""


def _lookup(name: str | None):
    key = (name or "utf-8").strip().lower()
    if key not in CHARSETS:
        raise UnknownCharset(f"unsupported encoding {name!r}")
    return CHARSETS[key]


def java_charset(name: str | None) -> str:
    return _lookup(name)[0]


def python_codec(name: str | None) -> str:
    return _lookup(name)[1]
