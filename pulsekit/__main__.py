"""``python -m pulsekit`` runs the command-line runner."""

import sys

from pulsekit.cli import main

sys.exit(main())
