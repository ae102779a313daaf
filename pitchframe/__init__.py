"""Load, audit, update and report on football club data with Apache Spark."""

from pitchframe.session import build_session
from pitchframe.sources.database import Database

__all__ = ["Database", "build_session"]
