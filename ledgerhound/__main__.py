import sys

from ledgerhound.cli import main

sys.exit(main())
