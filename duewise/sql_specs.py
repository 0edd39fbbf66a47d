"""Reference SQL, in DuckDB's dialect, that specifies each query's expected result.

The statements are stored in the `sql` folder next to each query's code and read the input tables by
name. They enumerate dates and join rows where the library computes results directly, so they are
slow but easy to review and serve as an independent test. `${other}` expands to the text of `other.sql`.
"""

from functools import cache
from pathlib import Path
from string import Template


def load_sql_spec(name: str) -> str:
    """Load the complete SQL statement for a query, recursively expanding shared fragments."""
    template = Template(spec_files()[name].read_text(encoding="utf-8").strip())
    return template.substitute(
        {fragment: load_sql_spec(fragment) for fragment in template.get_identifiers()}
    )


@cache
def spec_files() -> dict[str, Path]:
    """Map the name of each statement and shared fragment to its file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
