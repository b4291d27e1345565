"""``python -m tarmac <job> <data_dir> ...`` runs one job; see ``tarmac.cli``."""

import sys

from tarmac.cli import main

sys.exit(main())
