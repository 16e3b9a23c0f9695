"""Entry point for `python -m haulhouse` and for `spark-submit`."""

from haulhouse.cli import main

raise SystemExit(main())
