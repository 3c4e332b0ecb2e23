"""Email-marketing analytics on PySpark."""

from mailtally.settings import Period, Settings

__all__ = ["Period", "Settings"]
