import sys

from starmill.cli import main

sys.exit(main())
