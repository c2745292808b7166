from costloom.cli import main

raise SystemExit(main())
