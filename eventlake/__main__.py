"""``python -m eventlake ...`` runs the load's command line."""

import sys

from eventlake.cli import main

sys.exit(main())
