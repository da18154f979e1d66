"""Entry point for `python -m statlake`."""

from statlake.cli import main

raise SystemExit(main())
