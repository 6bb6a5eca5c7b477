"""``python -m starcast``: run a job from the command line."""

from starcast.cli import main

raise SystemExit(main())
