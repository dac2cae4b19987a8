"""The warehouse: session, ledger and step tables, session storage and the JDBC copy."""

__all__ = [
]
