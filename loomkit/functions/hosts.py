"""Address cleaning rules for trace addresses such as ``10.0.0.1.5000`` or ``10.0.0.9.80:``.

The rules disagree on purpose; each is a named mode:

* ``no_colon``      – drop one trailing ``:``.
* ``last_dot``      – the part before the last ``.`` (port removed), null without a dot.
* ``protocol_host`` – ``no_colon``, then ``last_dot`` only for ``tcp`` and ``UDP,``;
  other or null protocols keep the address (portless ICMP addresses stay whole).
* ``numeric_host``  – remove every ``:``, then a final ``.digits``, whatever the protocol
  (so a portless ``10.0.0.3`` loses its last octet).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Protocol values whose addresses carry a port after the last dot.
PORT_PROTOCOLS = ("tcp", "UDP,")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_colon(addr: str | Column) -> Column:
    """The address without one trailing ':'."""
    a = _col(addr)
    return F.when(a.endswith(":"), a.substr(F.lit(1), F.length(a) - 1)).otherwise(a)


def last_dot(addr: str | Column) -> Column:
    """The part before the last '.', dropping the port; null when there is no dot."""
    a = _col(addr)
    return F.when(a.contains("."), F.regexp_replace(a, r"\.[^.]*\z", ""))


def protocol_host(addr: str | Column, protocol: str | Column) -> Column:
    """``no_colon``, then ``last_dot`` only for ``tcp`` and ``UDP,``.

    Other or null protocols keep the address (without its trailing colon).
    """
    trimmed = no_colon(addr)
    return F.when(_col(protocol).isin(*PORT_PROTOCOLS), last_dot(trimmed)).otherwise(trimmed)


def numeric_host(addr: str | Column) -> Column:
    """Every ':' removed, then a final '.digits' removed, whatever the protocol."""
    return F.regexp_replace(F.translate(_col(addr), ":", ""), r"\.[0-9]+\z", "")

