import sys

from chartlens.cli import main

sys.exit(main())
