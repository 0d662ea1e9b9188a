"""Test filesystem accessible only through one session's config, using a dummy access key."""

import uuid
from pathlib import Path

from kithlink.storage.calls import compile_and_load_java


class Vault:
    """Provide a Spark ``session`` in which ``uri`` maps to the local ``folder``."""

    def __init__(self, spark, tmp_path, **settings):
        loader = compile_and_load_java(
            spark, Path(__file__).with_name("Vault.java").read_text()
        )
        spark._jsc.hadoopConfiguration().setClassLoader(loader)
        name = f"v{uuid.uuid4().hex}"
        self.folder = tmp_path / name
        self._log = tmp_path / f"{name}.log"
        self.folder.mkdir()
        self.uri = f"vault://{name}{self.folder}"
        self.session = spark.newSession()
        fs_config = {
            "impl": "kithlink.tests.Vault",
            "key": "made-up key",
            "log": str(self._log),
        }
        for key, value in (fs_config | settings).items():
            self.session.conf.set(key if "." in key else f"fs.vault.{key}", value)

    def put(self, contents):
        for path, content in contents.items():
            (self.folder / path).parent.mkdir(parents=True, exist_ok=True)
            (self.folder / path).write_bytes(content)

    def contents(self, subdir=""):
        root = self.folder / subdir
        files = (path for path in root.rglob("*") if path.is_file())
        return {str(path.relative_to(root)): path.read_bytes() for path in files}

    def take_calls(self):
        """Return and clear the logged (caller, operation, path) tuples. Tasks are logged by ID."""
        lines = self._log.read_text().split("\n")[:-1]
        self._log.write_text("")
        return [tuple(line.split("\t", 2)) for line in lines]
