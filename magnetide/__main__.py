import sys

from magnetide.cli import main

sys.exit(main())
