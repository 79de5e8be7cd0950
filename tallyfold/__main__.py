import sys

from tallyfold.cli import main

sys.exit(main())
