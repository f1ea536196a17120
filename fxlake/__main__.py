import sys

from fxlake.cli import main

sys.exit(main())
