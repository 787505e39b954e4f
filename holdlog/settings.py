"""The settings file of the command line. `holdlog.example.toml` explains each entry."""

import tomllib
from dataclasses import dataclass, field
from pathlib import Path
from zoneinfo import available_timezones

from holdlog.sources.database import Database


class SettingsError(ValueError):
    """Raised when missing or invalid settings or arguments prevent a command from running."""


@dataclass(frozen=True)
class Settings:
    """Data and export directories, plus other job configuration."""

    data_dir: str
    export_dir: str
    zone: str
    source_zone: str = "UTC"
    further_hold_columns: str = ""
    salt: str | None = field(default=None, repr=False)
    database: Database | None = None
    spark: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Load settings from a TOML file, raising `SettingsError` for missing, unknown or invalid entries."""
        try:
            config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            if "database" in config:
                config["database"] = Database(**config["database"])
            settings = cls(**config)
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(f"cannot use {path}: {error}") from error
        if (
            unknown_zones := {settings.zone, settings.source_zone}
            - available_timezones()
        ):
            raise SettingsError(
                f"cannot use {path}: unknown time zone {min(unknown_zones)!r}"
            )
        return settings

    def required_salt(self) -> str:
        if not self.salt:
            raise SettingsError("this command needs a salt in the settings file")
        return self.salt

    def required_database(self) -> Database:
        if self.database is None:
            raise SettingsError(
                "this command needs a [database] section in the settings file"
            )
        return self.database
