import sys

from playstar.cli import main

sys.exit(main())
